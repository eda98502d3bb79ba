"""Per-group k-means over distinct points weighted by member count.

Groups that fit in a single task are solved in parallel, each within one task. Larger groups use
distributed DataFrame aggregations. ``fitting`` selects the strategy for each group.
"""

from tierline.operators.clustering.bands import optimal_bands
from tierline.operators.clustering.fitting import (
    adapt,
    fit_best_of_restarts,
    fit_optimal,
    fit_random,
    fit_repeatable,
    refit,
)
from tierline.operators.clustering.mllib import fit_mllib
from tierline.operators.clustering.models import CENTRES, Models
from tierline.operators.clustering.points import Points

__all__ = [
    "CENTRES",
    "Models",
    "Points",
    "adapt",
    "fit_best_of_restarts",
    "fit_mllib",
    "fit_optimal",
    "fit_random",
    "fit_repeatable",
    "optimal_bands",
    "refit",
]
