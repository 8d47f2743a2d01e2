"""Hyperparameters for gradient-boosted models."""

from dataclasses import dataclass

LOSSES = LOG_LOSS, SQUARED_ERROR, EXPONENTIAL, PAIRWISE = (
    "log_loss",
    "squared_error",
    "exponential",
    "pairwise",
)
MAX_DEPTH = 16
MAX_BINS = 255


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for one gradient-boosted model.

    ``l2`` regularizes leaf values, ``min_gain`` is the minimum gain required to split, and
    ``min_child_weight`` is the minimum Hessian sum in each child. The ``*_share`` fields are
    subsampling fractions; every tree draws a new sample. ``held_out_fold`` is excluded from training.

    A feature with at most ``bins`` distinct values can be split between any two of them; other
    features are discretized into that many bins. Models fitted together use the largest ``bins``.
    """

    loss: str = LOG_LOSS
    trees: int = 100
    rate: float = 0.1
    depth: int = 3
    l2: float = 0.0
    min_gain: float = 0.0
    min_child_weight: float = 1e-3
    row_share: float = 1.0
    tree_feature_share: float = 1.0
    level_feature_share: float = 1.0
    seed: int = 0
    held_out_fold: int | None = None
    bins: int = 64

    def __post_init__(self) -> None:
        fractions = (self.row_share, self.tree_feature_share, self.level_feature_share)
        if self.loss not in LOSSES:
            raise ValueError(f"unknown loss {self.loss!r}")
        if not 1 <= self.depth <= MAX_DEPTH:
            raise ValueError(f"the depth must lie between 1 and {MAX_DEPTH}")
        if not 2 <= self.bins <= MAX_BINS:
            raise ValueError(f"the bins must number between 2 and {MAX_BINS}")
        if not all(0 < fraction <= 1 for fraction in fractions):
            raise ValueError("shares must lie above 0 and at most at 1")
        if min(self.trees, self.rate, self.min_child_weight) <= 0 or self.l2 < 0:
            raise ValueError(
                "trees, rate and min_child_weight must be positive, l2 not negative"
            )

    @property
    def draws_features(self) -> bool:
        """Whether features are subsampled per tree or per level."""
        return min(self.tree_feature_share, self.level_feature_share) < 1


DEEP_CLASSIFIER = BoostingParams(
    trees=100, rate=0.3, depth=6, l2=1.0, min_child_weight=1.0, seed=1000
)
LONG_CLASSIFIER = BoostingParams(trees=1000, l2=1.0, min_child_weight=1.0)
LONG_REGRESSOR = BoostingParams(SQUARED_ERROR, trees=1000, l2=1.0, min_child_weight=1.0)
RANKER = BoostingParams(
    PAIRWISE,
    trees=100,
    rate=0.01,
    depth=5,
    l2=10.0,
    min_gain=0.1,
    min_child_weight=1.1,
    row_share=0.7,
    tree_feature_share=0.7,
    level_feature_share=0.7,
)
