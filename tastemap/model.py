"""Model artifacts shared between training and serving."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class SkipGram:
    """Training hyperparameters. These and the input sentences determine the model, regardless of cluster configuration.

    ``min_count`` counts purchases, not buyers or units. Each task trains on up to ``shard_purchases`` purchases before
    results are merged across tasks. Within a batch of pairs, a vector's learning rate times its occurrence count is
    capped at ``max_batch_step`` so that updates to popular products do not overshoot. ``negatives`` applies only to
    negative sampling.
    """

    size: int = 5
    window: int = 5
    min_count: int = 3
    rate: float = 0.025
    passes: int = 1
    sentence_length: int = 1_000
    negatives: int = 5
    shard_purchases: int = 250_000
    max_batch_step: float = 0.5
    seed: int = 42

    def __post_init__(self):
        for name, value in vars(self).items():
            if name != "seed" and value <= 0:
                raise ValueError(f"{name} must be positive, not {value}")


@dataclass(frozen=True)
class TrainingMetadata:
    """Details of a training run: the trainer used and the number of purchases, steps per pass and shards."""

    trainer: str
    purchases: int
    steps: int
    shards: int


@dataclass(frozen=True)
class Model:
    """Product embeddings. ``vectors`` has one row per product: ``product_id`` and ``vector``.

    ``training`` is None for externally trained models.
    """

    vectors: DataFrame
    settings: SkipGram
    training: TrainingMetadata | None = None


@dataclass(frozen=True)
class UserTable:
    """User embeddings and purchase histories.

    ``vectors`` has one row per user: ``user_id``, ``purchases`` and ``vector``.
    ``histories`` has ``user_id``, ``part`` and ``products``; long histories span multiple rows.
    """

    vectors: DataFrame
    histories: DataFrame


@dataclass(frozen=True)
class Release:
    """A published model and its user table. ``run`` is the release number, starting at 1."""

    run: int
    model: Model
    users: UserTable


class EmptyVocabularyError(ValueError):
    """Raised when no product has enough purchases to be included in the vocabulary."""
