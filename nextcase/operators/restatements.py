"""Deduplicate the records in which distributors restate a cell's total.

The most recently uploaded record is kept. Ties are broken by the greatest object key, then by the last
position in that file, so the result doesn't depend on the order in which files arrive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, struct, when

from nextcase.functions.columns import any_null
from nextcase.operators.deliveries import CELL_KEYS


def flag_incomplete_records(records: DataFrame) -> DataFrame:
    """Set ``fault`` on well-formed records with a null key or quantity, since they can't restate a cell."""
    is_incomplete = any_null([*CELL_KEYS, "quantity"])
    return records.withColumn(
        "fault", coalesce("fault", when(is_incomplete, "empty field"))
    )


def get_latest_restatements(records: DataFrame) -> DataFrame:
    """Return each cell's latest ``quantity``, ``uploaded_at`` and ``source_key``, and its ``restatements`` count."""
    return (
        records.withColumnRenamed("object_key", "source_key")
        .groupBy(*CELL_KEYS)
        .agg(_latest_record_agg("position"), count("*").alias("restatements"))
        .select(
            *CELL_KEYS,
            "_latest.quantity",
            "_latest.uploaded_at",
            "_latest.source_key",
            "restatements"
        )
    )


def merge_restatements(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the `get_latest_restatements` results of two disjoint sets of files."""
    return (
        existing.unionByName(updates)
        .groupBy(*CELL_KEYS)
        .agg(_latest_record_agg(), F.sum("restatements").alias("restatements"))
        .select(
            *CELL_KEYS,
            "_latest.quantity",
            "_latest.uploaded_at",
            "_latest.source_key",
            "restatements"
        )
    )


def _latest_record_agg(*tie_breakers: str) -> Column:
    return F.max(struct("uploaded_at", "source_key", *tie_breakers, "quantity")).alias(
        "_latest"
    )
