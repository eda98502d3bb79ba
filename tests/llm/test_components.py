import random

import pytest

from tests.llm.corpora import brute_force_components
from tierline.llm.components import connected_components
from tierline.session import TASK_ROWS, session_settings


@pytest.mark.parametrize("task_rows", [200, TASK_ROWS.default])
def test_components_match_brute_force_on_path_star_and_random_graphs(spark, task_rows):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *((node, node + 1) for node in range(100)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, leaf) for leaf in range(2000, 2300)),
        *((rng.randrange(-500, -100), rng.randrange(-500, -100)) for _ in range(300)),
        (5000, 5000),
        (0, 1),
    ]
    components = brute_force_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = spark.createDataFrame(
        [*edges, (None, 7), (None, None)], "a long, b long"
    )
    with session_settings(spark, {TASK_ROWS.key: task_rows}):
        actual = connected_components(edges_df).collect()
    assert sorted(actual) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
