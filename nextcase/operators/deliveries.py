"""Filters and aggregations for the feed of delivery lines.

A line has ``line_id``, ``market``, ``store``, ``product``, ``quantity`` and ``delivered_at``, a timestamp
without time zone. Lines with the same ``line_id`` are duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff, struct

from nextcase.functions.columns import any_null, total

STORE_KEYS = ("market", "store")
CELL_KEYS = ("market", "store", "product")


def period_totals(deliveries: DataFrame, days: int = 90) -> DataFrame:
    """Deduplicate and sum ``quantity`` per cell over the ``days`` ending on ``as_of``, the feed's latest date."""
    delivery_date = col("delivered_at").cast("date")
    latest_date = deliveries.agg(F.max("delivered_at").cast("date")).scalar()
    return (
        deliveries.where(~any_null(CELL_KEYS))
        .withColumn("as_of", latest_date)
        .where(date_diff("as_of", delivery_date) < days)
        .select("line_id", *CELL_KEYS, "quantity", "as_of")
        .distinct()
        .groupBy(*CELL_KEYS, "as_of")
        .agg(total("quantity").alias("quantity"))
        .select(*CELL_KEYS, "quantity", "as_of")
    )


def rolling_totals(
    deliveries: DataFrame, days: int = 90, slide_days: int = 30
) -> DataFrame:
    """Count lines and sum quantities per cell in sliding windows. Expects a deduplicated batch or stream."""
    window = F.window("delivered_at", f"{days} days", f"{slide_days} days")
    return (
        deliveries.where(~any_null([*CELL_KEYS, "delivered_at"]))
        .groupBy(window, *CELL_KEYS)
        .agg(count("*").alias("line_count"), total("quantity").alias("quantity"))
        .select(
            col("window.start").cast("date").alias("window_start"),
            *CELL_KEYS,
            "line_count",
            "quantity",
        )
    )


def filter_valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the lines with a positive quantity and a non-null market, store and product."""
    return deliveries.where(~any_null(CELL_KEYS)).where(col("quantity") > 0)


def delivered_pairs(deliveries: DataFrame) -> DataFrame:
    """Return the distinct (market, store, product) keys that have a valid delivery."""
    return filter_valid_deliveries(deliveries).select(*CELL_KEYS).distinct()


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each cell's earliest valid, timestamped delivery in a batch or stream, breaking ties by ``line_id``."""
    earliest = F.min(struct("delivered_at", "line_id", "quantity")).alias("_first")
    timestamped = filter_valid_deliveries(deliveries).where(
        col("delivered_at").isNotNull()
    )
    return timestamped.groupBy(*CELL_KEYS).agg(earliest).select(*CELL_KEYS, "_first.*")
