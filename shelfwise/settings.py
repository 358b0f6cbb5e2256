"""Recommender settings and their defaults."""

from __future__ import annotations

from dataclasses import dataclass, field, fields, replace
from datetime import date, timedelta


@dataclass(frozen=True)
class SplitPeriods:
    """Exclusive end dates of the training and validation periods. The test period starts on ``val_end``."""

    train_end: str = "2020-09-01"
    val_end: str = "2020-09-08"

    def __post_init__(self):
        if date.fromisoformat(self.train_end) > date.fromisoformat(self.val_end):
            raise ValueError(
                f"train_end {self.train_end} lies after val_end {self.val_end}"
            )

    @classmethod
    def before(cls, cutoff_date: str, validation_days: int) -> SplitPeriods:
        """Create periods whose validation window ends the day before ``cutoff_date``."""
        val_end = date.fromisoformat(cutoff_date)
        return cls(
            (val_end - timedelta(validation_days)).isoformat(), val_end.isoformat()
        )


@dataclass(frozen=True)
class PopularitySettings:
    """Time-decayed popularity retrieval. Missing customer ages are imputed with ``assumed_age``."""

    decay_days: float = 30.0
    assumed_age: float = 35.0
    candidates: int = 50


@dataclass(frozen=True)
class RecencySettings:
    """Co-occurrence retrieval, based on articles bought by the same customers within the last ``window_days``."""

    decay_days: float = 14.0
    window_days: int = 28
    boost: float = 2.0
    candidates: int = 40


@dataclass(frozen=True)
class ContentSettings:
    """Retrieval by catalog text similarity: ``neighbors`` articles for each of the last ``recent_purchases``."""

    vocabulary: int = 5000
    recent_purchases: int = 10
    neighbors: int = 30
    candidates: int = 50


@dataclass(frozen=True)
class AlsSettings:
    """Implicit-feedback matrix factorisation. Each observed pair has weight ``1 + alpha * confidence``."""

    factors: int = 128
    regularization: float = 0.01
    iterations: int = 15
    alpha: float = 1.0
    seed: int = 42
    candidates: int = 80


@dataclass(frozen=True)
class TowerSettings:
    """Two-tower retrieval. Search is exact unless ``indexed`` enables an inverted-file (IVF) index."""

    width: int = 64
    epochs: int = 10
    merges_per_epoch: int = 2
    batch_size: int = 512
    learning_rate: float = 0.001
    weight_decay: float = 0.00001
    dropout: float = 0.2
    temperature: float = 0.07
    seed: int = 42
    candidates: int = 50
    indexed: bool = False


@dataclass(frozen=True)
class FusionSettings:
    """Weighted reciprocal rank fusion. A source's top-ranked article scores ``weight / rank_offset``."""

    weights: dict[str, float] = field(
        default_factory=lambda: {
            "als": 1.0,
            "two_tower": 0.9,
            "recency": 0.8,
            "content": 0.5,
            "popularity": 0.3,
        }
    )
    other_weight: float = 0.5
    rank_offset: int = 60
    candidates: int = 100


@dataclass(frozen=True)
class RankerSettings:
    """LambdaRank gradient-boosted trees, trained on ``features`` or on the twenty default features.

    Any numeric column of the featurized candidates can be listed; other names evaluate to 0. Trees grow level-wise,
    or with ``leaf_wise`` by always splitting the leaf with the highest gain, with no depth limit.
    With ``early_stopping``, the full model holds out every fifth customer and is truncated at the best holdout round.
    With ``overlap``, training is pipelined: a tree's upper splits are chosen while the previous few are still growing.
    """

    trees: int = 300
    max_leaves: int = 63
    learning_rate: float = 0.05
    feature_fraction: float = 0.8
    min_leaf_rows: int = 20
    l2: float = 1.0
    bins: int = 64
    features: tuple[str, ...] = ()
    leaf_wise: bool = False
    overlap: bool = True
    early_stopping: bool = False
    patience: int = 30
    ndcg_at: int = 12
    seed: int = 42

    def __post_init__(self):
        object.__setattr__(self, "features", tuple(dict.fromkeys(self.features)))
        if not 2 <= self.bins <= 255:
            raise ValueError(f"bins must lie between 2 and 255, not {self.bins}")


@dataclass(frozen=True)
class SegmentSettings:
    """K-means clustering on standardized behavioural features, keeping the best of ``starts`` runs."""

    segments: int = 5
    starts: int = 10
    seed: int = 42


@dataclass(frozen=True)
class ListSettings:
    """Final recommendation lists. Customers with fewer than ``warm_from`` purchases take the cold-start path."""

    size: int = 12
    max_per_category: int = 3
    warm_from: int = 3
    ttl_seconds: int = 300


@dataclass(frozen=True)
class Settings:
    """All settings, with one section per recommender component."""

    periods: SplitPeriods = SplitPeriods()
    popularity: PopularitySettings = PopularitySettings()
    recency: RecencySettings = RecencySettings()
    content: ContentSettings = ContentSettings()
    als: AlsSettings = AlsSettings()
    towers: TowerSettings = TowerSettings()
    fusion: FusionSettings = field(default_factory=FusionSettings)
    ranker: RankerSettings = RankerSettings()
    segments: SegmentSettings = SegmentSettings()
    lists: ListSettings = ListSettings()

    @classmethod
    def from_dict(cls, overrides: dict[str, dict]) -> Settings:
        """Create settings by applying ``{"section": {"name": value}}`` overrides to the defaults."""
        unknown = overrides.keys() - {section.name for section in fields(cls)}
        if unknown:
            raise ValueError(f"unknown settings sections: {sorted(unknown)}")
        return cls(
            **{
                name: replace(getattr(cls(), name), **values)
                for name, values in overrides.items()
            }
        )


DEFAULTS = Settings()
