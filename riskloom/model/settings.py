"""Training hyperparameters and presets."""

from dataclasses import dataclass

SEED = 1024
FOLD_COUNT = 5


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for a gradient-boosted tree model. Each round fits one tree to the current gradients.

    Attributes:
        learning_rate: Shrinkage factor applied to the output of every tree after the first.
        column_share: Fraction of features considered at each split, resampled from the full feature set.
        row_share: Fraction of rows sampled for each tree.
        max_leaves: Maximum leaves per tree. Trees grow level-wise, as deep as this and `max_depth` allow.
        min_leaf_rows: Minimum number of rows per leaf.
        max_bins: Maximum number of bins used to find split thresholds for a feature.
        max_rounds: Maximum number of boosting rounds.
        patience: Stop early after this many rounds without a better validation AUC. None runs all `max_rounds`.
    """

    learning_rate: float
    column_share: float
    row_share: float
    max_leaves: int
    min_leaf_rows: int
    max_depth: int = 8
    max_bins: int = 255
    max_rounds: int = 20_000
    patience: int | None = 200

    def __post_init__(self) -> None:
        if (
            min(
                self.max_rounds,
                self.depth,
                1 if self.patience is None else self.patience,
            )
            < 1
        ):
            raise ValueError("Rounds, patience and depth must be at least 1")

    @property
    def depth(self) -> int:
        return min(self.max_depth, self.max_leaves.bit_length() - 1)


# Tuned presets. 0: low learning rate and feature fraction. 1: light subsampling, large leaves. 2: faster variant of 0.
PRESETS = (
    TrainingSettings(
        learning_rate=0.01,
        column_share=0.1256817,
        row_share=1.0,
        max_leaves=35,
        min_leaf_rows=38,
    ),
    TrainingSettings(
        learning_rate=0.015,
        column_share=0.9497036,
        row_share=0.8715623,
        max_leaves=35,
        min_leaf_rows=158,
    ),
    TrainingSettings(
        learning_rate=0.02,
        column_share=0.1256817,
        row_share=0.9673965,
        max_leaves=34,
        min_leaf_rows=38,
    ),
)

# Few rounds, a high learning rate and shallow trees: trains a usable model in seconds, for exploration.
QUICK_PRESET = TrainingSettings(
    learning_rate=0.2,
    column_share=0.2,
    row_share=0.6,
    max_leaves=8,
    min_leaf_rows=100,
    max_bins=32,
    max_rounds=20,
    patience=None,
)


def resolve_settings(preset: int | TrainingSettings) -> TrainingSettings:
    """Look up a preset by index. A `TrainingSettings` instance is returned unchanged."""
    if isinstance(preset, TrainingSettings):
        return preset
    if preset not in range(len(PRESETS)):
        raise ValueError(f"Presets are numbered 0 to {len(PRESETS) - 1}, not {preset}")
    return PRESETS[preset]
