"""A quality classifier: a factorisation machine (Rendle, 2010) over the features from `quality_features`.

Each pairwise feature interaction is weighted by the dot product of the two features' latent vectors. The interactions
add up to half of "the square of the sum minus the sum of the squares", so scoring is linear in a document's feature count.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    least,
    lit,
    log2,
    octet_length,
    rint,
    xxhash64,
)
from pyspark.sql.types import NumericType

from nextcase.llm.batches import (
    to_list_array,
    rebatch_by_text_bytes,
    slice_by_text_bytes,
)
from nextcase.llm.quality_features import (
    NUM_FEATURES,
    WORD_BUCKETS,
    Features,
    extract_features,
)
from nextcase.llm.staging import stage_to_storage
from nextcase.llm.text import sanitize_text
from nextcase.session import use_small_batches

_EXAMPLE_KEYS = ["doc_id", "content"]


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training a quality model.

    Training uses a hash-based sample of at most ``max_documents`` labelled documents, with at most ``max_entries``
    word features in total, at 8 bytes each. ``metadata`` lists additional feature columns; numeric values are
    bucketed by power of two.
    """

    metadata: tuple[str, ...] = ()
    max_documents: int = 10_000
    max_entries: int = 16_000_000
    rank: int = 8
    steps: int = 300
    batch_documents: int = 96
    learning_rate: float = 0.03
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. ``parameters`` has one column per feature: its linear weight followed by its latent vector."""

    bias: float
    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    def scores(self, features: Features) -> np.ndarray:
        return _forward(self.bias, self.parameters, features)[0]

    def score(self, docs: DataFrame) -> Column:
        """Return the predicted probability of label 1 for each row of ``docs``. A null text is treated as empty."""

        @arrow_udf("double")
        def quality_score(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, metadata_hashes in batches:
                for rows in slice_by_text_bytes(texts, row_bytes=256):
                    yield pa.array(
                        self.scores(
                            extract_features(texts[rows], metadata_hashes[rows])
                        )
                    )

        use_small_batches(docs.sparkSession)
        return quality_score(sanitize_text(), _hash_metadata(docs, self.metadata))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from ``docs``, joined on ``doc_id``.

    Null and unmatched labels are skipped, and multiple labels for one id are averaged. Duplicate rows count once.
    With no training examples, every score is 0.5. The model is independent of row order and partitioning.
    """
    examples = _sample_training_examples(docs, labels, config).sort_by(
        [(name, "ascending") for name in _EXAMPLE_KEYS]
    )
    if not len(examples):
        return QualityModel(
            0.0, np.zeros((1 + config.rank, NUM_FEATURES), np.float32), config.metadata
        )
    columns, values = (
        examples[name].combine_chunks() for name in ("columns", "values")
    )
    features = Features(
        columns.value_lengths().to_numpy(),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    return _fit_with_adam(features, examples["quality"].to_numpy(), config)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for each row, without a shuffle. Null ids and duplicate rows pass through."""
    return docs.select("doc_id", model.score(docs).alias("score"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, preserving all columns."""
    return docs.where(model.score(docs) >= min_score)


def _hash_metadata(docs: DataFrame, column_names: Sequence[str]) -> Column:
    def to_category(name: str) -> Column:
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        return (
            rint(log2(F.abs(docs[name].cast("double")) + 1))
            if is_numeric
            else docs[name]
        )

    return array(
        *(xxhash64(lit(name), to_category(name)) for name in column_names)
    ).cast("array<long>")


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect the features and labels of the training sample. Sampling uses only keys to avoid shuffling text."""
    use_small_batches(docs.sparkSession)
    metadata_hashes = _hash_metadata(docs, config.metadata)
    rows = docs.select(
        col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        metadata_hashes.alias("tags"),
    )
    rows = rows.withColumn("content", xxhash64("text", "tags"))
    mean_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    sort_keys = [xxhash64(lit(config.seed), *_EXAMPLE_KEYS), *_EXAMPLE_KEYS]
    max_doc_entries = least(ceil(octet_length("text") / 2), lit(WORD_BUCKETS))
    sample = stage_to_storage(
        rows.select(*_EXAMPLE_KEYS, max_doc_entries.alias("entries"))
        .distinct()
        .join(mean_labels, "doc_id")
        .orderBy(*sort_keys)
        .limit(config.max_documents)
        .withColumn("entries", F.sum("entries").over(Window.orderBy(*sort_keys)))
        .where(col("entries") <= config.max_entries)
    )

    def extract_batch_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, row_bytes=256):
            features = extract_features(batch["text"], batch["tags"])
            arrays = {
                "columns": to_list_array(features.columns, features.lengths),
                "values": to_list_array(features.values, features.lengths),
            }
            yield pa.record_batch(
                {name: batch[name] for name in (*_EXAMPLE_KEYS, "quality")} | arrays
            )

    schema = "doc_id long, content long, quality double, columns array<int>, values array<float>"
    # Safe to broadcast: the sample has at most ``max_documents`` rows of four numeric columns.
    return (
        rows.join(broadcast(sample), _EXAMPLE_KEYS)
        .mapInArrow(extract_batch_features, schema)
        .dropDuplicates(_EXAMPLE_KEYS)
        .toArrow()
    )


def _forward(
    bias: float, parameters: np.ndarray, features: Features
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the scores, the per-entry terms (feature value times parameters), and the per-row sums of those terms."""
    terms = parameters.take(features.columns, axis=1) * features.values
    sums = features.row_sums(terms).astype(np.float64)
    sum_of_squares = features.row_sums(np.square(terms[1:])).astype(np.float64)
    logits = bias + sums[0] + sum(np.square(sums[1:]) - sum_of_squares) / 2
    return (1 + np.tanh(logits / 2)) / 2, terms, sums


def _fit_with_adam(
    features: Features, labels: np.ndarray, config: TrainingConfig
) -> QualityModel:
    """Minimise the logistic loss with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(config.seed)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    parameters = np.zeros((1 + config.rank, NUM_FEATURES), np.float32)
    parameters[1:] = rng.normal(0, 0.01, parameters[1:].shape)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, config.steps + 1):
        rows = rng.choice(
            len(labels), min(config.batch_documents, len(labels)), replace=False
        )
        batch = features.take(rows)
        scores, terms, sums = _forward(bias, parameters, batch)
        entry_grads = np.repeat(sums, batch.lengths, axis=1) - terms
        entry_grads[0] = 1
        entry_grads *= (
            np.repeat((scores - labels[rows]) / len(rows), batch.lengths) * batch.values
        )
        gradient = np.array(
            [np.bincount(batch.columns, grad, NUM_FEATURES) for grad in entry_grads],
            np.float32,
        )
        gradient += config.penalty * parameters

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (np.square(gradient) - second_moment)
        step_size = (
            config.learning_rate * (1 - (step - 1) / config.steps) / (1 - 0.9**step)
        )
        # The large epsilon prevents rare words from getting updates as large as those of common features.
        parameters -= (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
    return QualityModel(bias, parameters, config.metadata)
