"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the standard tables. All stages except
the last preserve the input columns. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nextcase.llm.near_duplicates import drop_near_duplicates
from nextcase.llm.quality_model import filter_by_quality_score
from nextcase.llm.queries import (
    MIN_QUALITY,
    MIX_BUDGET,
    packed,
    read,
    plan_default_mix,
    train_default_quality_model,
)
from nextcase.llm.secret_scan import redact_secrets
from nextcase.llm.staging import stage_to_storage
from nextcase.llm.text import sanitize_text


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. Duplicate rows are kept or dropped together."""
    return filter_by_quality_score(
        docs,
        train_default_quality_model(docs, read(spark, sf_dir, "labels")),
        MIN_QUALITY,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ``doc_id`` in each group."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and adjust ``n_chars`` by the change in length. All rows and null values are preserved."""
    n_chars = col("n_chars")
    length = F.length(sanitize_text())
    return redact_secrets(docs.withColumn("n_chars", n_chars - length)).withColumn(
        "n_chars", n_chars + length
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each row appears zero, one or two times."""
    return plan_default_mix(docs).apply(docs, MIX_BUDGET)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a packed sequence."""
    return packed(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to shared storage for the next to read."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_to_storage(stage(spark, docs, sf_dir))
    return docs
