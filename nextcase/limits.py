"""Size limits that control how work is partitioned. They affect speed and memory use, not exact results.

Each can be set per session, for example ``--conf spark.nextcase.tileStores=4096``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A Spark session config key and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured table size for a broadcast join.
BROADCAST_BYTES = Limit("spark.nextcase.broadcastBytes", 32 * 1024 * 1024)

# Row count above which a join key is considered skewed and split across tasks.
ROWS_PER_KEY = Limit("spark.nextcase.rowsPerKey", 500_000)

# Rows per task in high-cardinality aggregations, where nearly every key is unique.
ROWS_PER_TASK = Limit("spark.nextcase.rowsPerTask", 500_000)

# Stores per scoring task.
TILE_STORES = Limit("spark.nextcase.tileStores", 16_384)

# Products per scoring or training task.
TILE_PRODUCTS = Limit("spark.nextcase.tileProducts", 4_096)

# Ratings per training task.
TILE_RATINGS = Limit("spark.nextcase.tileRatings", 2_000_000)

# Ratings per chunk when a task packs or rearranges a tile.
STRIP_RATINGS = Limit("spark.nextcase.stripRatings", 250_000)
