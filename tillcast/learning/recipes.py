"""Regression model specs and hyperparameter search grids."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml import Estimator, regression

from tillcast import __version__
from tillcast.schema import SEED


def make_cache_key(title: str, *key_parts: object) -> str:
    """Build a cache key from the title, the package version and the values that determine the result."""
    digest = hashlib.sha256(repr((key_parts, __version__)).encode()).hexdigest()
    return f"{title.lower().replace(' ', '-')}-{digest[:16]}"


@dataclass(frozen=True)
class Recipe:
    """A named MLlib regressor and its hyperparameters."""

    name: str
    estimator: type[Estimator]
    settings: Mapping[str, float]

    @property
    def is_linear(self) -> bool:
        """Whether this is a linear regression, which only sums over rows, so order and partitioning do not matter."""
        return self.estimator is regression.LinearRegression

    def with_settings(self, **overrides: float) -> Recipe:
        """Return a copy of this spec with the given MLlib parameters added or overridden."""
        return replace(self, settings={**self.settings, **overrides})

    def identity(self) -> tuple:
        """Return the values that determine the fit result, in a deterministic order."""
        return self.estimator.__name__, sorted(self.settings.items())


# The study's four models and their hyperparameters.
LINEAR = Recipe(
    "Linear Regression",
    regression.LinearRegression,
    {"maxIter": 100, "regParam": 0.01, "elasticNetParam": 0.5},
)
TREE = Recipe(
    "Decision Tree",
    regression.DecisionTreeRegressor,
    {"maxDepth": 10, "seed": SEED},
)
FOREST = Recipe(
    "Random Forest",
    regression.RandomForestRegressor,
    {"numTrees": 100, "maxDepth": 10, "subsamplingRate": 0.8, "seed": SEED},
)
BOOSTED = Recipe(
    "Gradient Boosted Trees",
    regression.GBTRegressor,
    {
        "maxIter": 100,
        "maxDepth": 8,
        "stepSize": 0.1,
        "subsamplingRate": 0.8,
        "seed": SEED,
    },
)


class Lineup(NamedTuple):
    """One spec per model type. Jobs accept a suite so that callers can override any model's hyperparameters."""

    linear: Recipe = LINEAR
    tree: Recipe = TREE
    forest: Recipe = FOREST
    boosted: Recipe = BOOSTED


DEFAULT_MODEL_SUITE = Lineup()


@dataclass(frozen=True)
class Search:
    """A grid of depths and tree counts for gradient-boosted trees, with the number of cross-validation folds."""

    depths: tuple[int, ...]
    tree_counts: tuple[int, ...]
    folds: int

    def candidate(self, depth: int, tree_count: int) -> Recipe:
        """Return the model spec for one grid point."""
        return replace(
            BOOSTED.with_settings(maxDepth=depth, maxIter=tree_count),
            name="Cross-Validated GBT",
        )

    def identity(self) -> tuple:
        """Return the values that determine the search result."""
        return self.depths, self.tree_counts, self.folds, BOOSTED.identity()


# The study's two grid searches.
DEPTH_GRID = Search(depths=(6, 8), tree_counts=(50,), folds=3)
WIDE_GRID = Search(depths=(6, 8), tree_counts=(80, 100), folds=5)
