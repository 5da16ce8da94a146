"""Model settings."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for the ridge, random forest and boosted models. The defaults match the monthly run."""

    ridge_penalty: float = 1.0
    forest_trees: int = 100
    forest_depth: int = 7
    forest_leaf_rows: int = 20
    boosted_trees: int = 100
    boosted_depth: int = 2
    learning_rate: float = 0.05
    boosted_row_share: float = 0.6
    seed: int = 123

    # Maximum number of bins per feature when choosing split thresholds.
    max_bins: int = 32
    # Maximum concurrent tree fits, each caching its own data. Fits with more tasks than available cores run serially.
    parallel_fits: int = 6
    # Number of partitions for a tree fit. Rows are sampled per partition, so this affects the model, like the seed.
    # None uses one partition per 5,000 rows up to eight partitions, and eight more for every 4 million rows.
    training_partitions: int | None = None


DEFAULT_SETTINGS = ModelSettings()
