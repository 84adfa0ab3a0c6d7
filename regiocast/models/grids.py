"""Default hyperparameter grids for model selection."""

from itertools import product

from regiocast.models.candidates import (
    BoostedTrees,
    RandomForest,
    Lasso,
    LeastSquares,
    KNeighbours,
    Ridge,
    SparseRidge,
)
from regiocast.models.examples import LabelledDataset

# Default search values for each hyperparameter.
ALPHAS = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
NEIGHBOUR_COUNTS = (3, 5, 11, 19)
MIN_SPLIT_GAINS = (0.5, 1.0, 1.5, 2.0, 5.0)
BOOSTED_TREE_COUNTS = (50, 100, 200)

SEARCH_FOLDS = 5
FOREST_FOLDS = 2

RIDGE_GRID = tuple(map(Ridge, ALPHAS))
SPARSE_RIDGE_GRID = tuple(map(SparseRidge, ALPHAS))
LASSO_GRID = tuple(map(Lasso, ALPHAS))
LINEAR_GRID = (LeastSquares(), *RIDGE_GRID, *LASSO_GRID)

FULL_GRID = (
    LeastSquares(normalize=False),
    LeastSquares(normalize=True),
    *RIDGE_GRID,
    *LASSO_GRID,
    *map(KNeighbours, NEIGHBOUR_COUNTS),
    *(
        BoostedTrees(trees, gain)
        for gain, trees in product(MIN_SPLIT_GAINS, BOOSTED_TREE_COUNTS)
    ),
)
# Covers every model family in FULL_GRID with a tenth as many trees to fit.
SHORT_GRID = (
    *(candidate for candidate in FULL_GRID if not isinstance(candidate, BoostedTrees)),
    *(BoostedTrees(trees, min_gain=1.0) for trees in (50, 100)),
)


def build_forest_grid(
    training: LabelledDataset, depth: int | None = None
) -> list[RandomForest]:
    """Build a random forest grid over tree count, features per split and bootstrapping.

    If ``depth`` is not set, it is tuned once on ``training`` and shared by all candidates.
    """
    depth = depth or RandomForest().useful_depth(training)
    param_grid = [
        *product((3, 10, 30), (2, 4, 6, 8), [True]),
        *product((3, 10), (2, 3, 4), [False]),
    ]
    return [RandomForest(*params, depth) for params in param_grid]
