"""Hyperparameters for the two boosted models and their blend, with presets of several sizes."""

from dataclasses import asdict, dataclass, replace


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for a gradient-boosted regressor with squared loss.

    `row_share` is the fraction of rows sampled per tree, and `feature_share` is the fraction of
    features sampled per node. `max_bins` limits the candidate thresholds per feature.

    The last three fields only affect performance: whether node IDs are cached between tree levels,
    the histogram memory per pass, and the rounds between checkpoints that truncate the lineage.
    """

    rounds: int
    max_depth: int
    learning_rate: float
    min_leaf_rows: int = 1
    row_share: float = 1.0
    feature_share: float = 1.0
    max_bins: int = 64
    seed: int = 0
    cache_node_ids: bool = False
    histogram_mb: int = 256
    checkpoint_interval: int = 10


@dataclass(frozen=True)
class BlendSettings:
    """Settings for a blend of two models, where `alpha` is the weight of model B."""

    model_a: BoostingSettings
    model_b: BoostingSettings
    alpha: float = 0.5

    def to_json(self) -> dict:
        """Return the settings as a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_json(cls, config: dict) -> "BlendSettings":
        """Deserialize the output of `to_json`. Settings with a default may be omitted."""
        model_settings = {
            name: BoostingSettings(**config[name]) for name in ("model_a", "model_b")
        }
        return cls(**{**config, **model_settings})


# Default settings: model A subsamples rows and features, while model B uses all of them.
FULL = BlendSettings(
    model_a=BoostingSettings(
        rounds=300,
        max_depth=10,
        learning_rate=0.03,
        min_leaf_rows=2,
        row_share=0.75,
        feature_share=0.75,
        seed=66,
    ),
    model_b=BoostingSettings(rounds=1000, max_depth=10, learning_rate=0.05),
)

# MLlib has no leaf regularization. A large minimum leaf size keeps 1,000 deep trees from
# overfitting, but prevents any split with fewer than 1,000 ratings.
LARGE_LEAVES = replace(FULL, model_b=replace(FULL.model_b, min_leaf_rows=500))

# Each tree level is one pass over the ratings: 880 here versus 13,000 above, with similar accuracy.
BALANCED = BlendSettings(
    model_a=replace(
        FULL.model_a, rounds=50, max_depth=8, learning_rate=0.2, min_leaf_rows=100
    ),
    model_b=replace(
        FULL.model_b, rounds=60, max_depth=8, learning_rate=0.25, min_leaf_rows=300
    ),
)

# 100 passes, for experiments that fit many models.
QUICK = BlendSettings(
    model_a=replace(FULL.model_a, rounds=10, max_depth=5, learning_rate=0.4),
    model_b=replace(FULL.model_b, rounds=10, max_depth=5, learning_rate=0.4),
)

PRESETS = {
    "full": FULL,
    "large-leaves": LARGE_LEAVES,
    "balanced": BALANCED,
    "quick": QUICK,
}
