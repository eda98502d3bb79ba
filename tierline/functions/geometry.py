"""Distance expressions for points and cluster centres stored as arrays of doubles.

Expressions are unrolled per coordinate and per centre, because Spark generates code for plain
arithmetic but interprets higher-order functions. All helpers take and return SQL fragments.
"""


def squared_distance(point: str, centre: str, dimensions: int) -> str:
    """Return the squared Euclidean distance between two points."""
    diffs = [f"({point}[{axis}] - {centre}[{axis}])" for axis in range(dimensions)]
    return f"({' + '.join(f'{diff} * {diff}' for diff in diffs)})"


def centre_distances(point: str, centres: str, k: int, dimensions: int) -> str:
    """Return the squared distance to each of ``k`` centres, with null for any missing from ``centres``."""
    distances = [
        squared_distance(point, f"get({centres}, {cluster})", dimensions)
        for cluster in range(k)
    ]
    return f"array({', '.join(distances)})"


def weighted_mean(point: str, weight: str, dimensions: int) -> str:
    """Return an aggregate expression for the mean of the points, weighted by ``weight``."""
    means = [
        f"sum({point}[{axis}] * {weight}) / sum({weight})" for axis in range(dimensions)
    ]
    return f"array({', '.join(means)})"
