"""Streaming jobs that maintain rolling totals, ratings and new placements from the delivery feed.

Delivery lines can arrive weeks late or be resent at any time, and none may be dropped. These streams
therefore set no watermark, and their state grows with the feed; it is stored on disk in RocksDB.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from nextcase.functions.columns import any_null, total
from nextcase.operators.deliveries import (
    CELL_KEYS,
    STORE_KEYS,
    first_deliveries,
    rolling_totals,
)
from nextcase.operators.joins import KeyFilter
from nextcase.operators.model import FactorModel
from nextcase.operators.ratings import (
    MARKET,
    binary_rating,
    log_rating,
    replace_at_or_below,
    store_share_rating,
)
from nextcase.operators.scoring import score_pairs
from nextcase.session import cut_lineage
from nextcase.sources.tables import KeyedTable
from nextcase.streaming.feeds import FeedJob, deduplicate_stream


def deduplicate_valid_lines(lines: DataFrame) -> DataFrame:
    """Drop lines with a null market, store or product, and deduplicate the rest by ``line_id``."""
    return deduplicate_stream(lines.where(~any_null(CELL_KEYS)), "line_id")


class RollingTotals(FeedJob):
    """Maintains per-cell ``totals`` over sliding windows of ``window_days`` that start every ``slide_days``.

    The streaming state holds only the line IDs seen so far. Each batch's aggregates are added to the stored totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_days: int = 90,
        slide_days: int = 30,
    ):
        super().__init__(spark, folder)
        self.totals = KeyedTable(
            spark, f"{folder}/totals", ["window_start", *CELL_KEYS]
        )
        self._window = window_days, slide_days

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_valid_lines(
            stream.select("line_id", *CELL_KEYS, "quantity", "delivered_at")
        ).drop("line_id")

    def apply(self, batch: DataFrame, tag: str) -> None:
        if self.totals.has(tag):
            return
        updates = rolling_totals(batch, *self._window)
        if self.totals.exists():
            keys = self.totals.keys
            measures = ("line_count", "quantity")
            existing = self.totals.read(KeyFilter(batch, STORE_KEYS)).select(
                *keys, struct(*measures).alias("_held")
            )
            sum_exprs = {
                name: col(name) + coalesce(col("_held")[name], lit(0))
                for name in measures
            }
            updates = (
                updates.join(existing, keys, "left")
                .withColumns(sum_exprs)
                .drop("_held")
            )
        self.totals.upsert(updates, tag)


class StoreRatings(FeedJob):
    """Maintains each cell's cumulative ``raw_quantity`` and its binary, log and store-share ``ratings``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings = KeyedTable(spark, f"{folder}/ratings", CELL_KEYS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_valid_lines(stream).select(
            *CELL_KEYS, col("quantity").alias("raw_quantity")
        )

    def apply(self, batch: DataFrame, tag: str) -> None:
        if self.ratings.has(tag):
            return
        # One delivery changes all of its store's shares, so recompute every rating of each affected store.
        if self.ratings.exists():
            existing = self.ratings.read(KeyFilter(batch, STORE_KEYS))
            batch = batch.unionByName(existing.select(*batch.columns))
        cells = cut_lineage(
            batch.groupBy(*CELL_KEYS).agg(total("raw_quantity").alias("raw_quantity"))
        )
        ratings = replace_at_or_below(cells.withColumn("quantity", col("raw_quantity")))
        ratings = binary_rating(ratings).withColumnRenamed("rating", "binary_rating")
        ratings = log_rating(ratings).withColumnRenamed("rating", "log_rating")
        ratings = store_share_rating(ratings, MARKET).withColumnRenamed(
            "rating", "share_rating"
        )
        self.ratings.upsert(ratings.drop("quantity", "store_total"), tag)


class NewPlacements(FeedJob):
    """Maintains ``placements``: the first delivery of each store-product pair not in ``purchases``.

    Each placement includes its ``model`` score and is corrected if an earlier delivery arrives late.
    Every batch scans ``purchases`` once, so materialize it first if it is expensive to compute.
    """

    def __init__(
        self, spark: SparkSession, folder: str, purchases: DataFrame, model: FactorModel
    ):
        super().__init__(spark, folder)
        self.placements = KeyedTable(spark, f"{folder}/placements", CELL_KEYS)
        self._bought = purchases
        self._model = model

    def prepare(self, stream: DataFrame) -> DataFrame:
        return first_deliveries(stream)

    def apply(self, batch: DataFrame, tag: str) -> None:
        # Filter the large tables to the batch's stores first, so they are scanned but not shuffled.
        store_filter = KeyFilter(batch, STORE_KEYS)
        new_pairs = batch.join(
            store_filter.narrow(self._bought), list(CELL_KEYS), "left_anti"
        )
        placed_on = col("delivered_at").cast("date").alias("placed_on")
        placements = new_pairs.select(
            *CELL_KEYS, "line_id", placed_on, col("quantity").alias("qty")
        )
        self.placements.upsert(
            score_pairs(placements, self._model.for_stores(store_filter)), tag
        )
