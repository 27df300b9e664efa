"""Partition each group's store-by-product matrix into tiles of bounded size.

Stores and products are hash-partitioned into blocks by code, and a tile pairs one store block with
one product block. Block counts scale with group size to handle skew, so a market with half of all
stores is spread over half of all tasks. Training and scoring both operate on tiles.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from nextcase.limits import BROADCAST_BYTES
from nextcase.operators.joins import lookup_join, estimate_table_bytes
from nextcase.session import cut_lineage

# Above this many tasks per core, each task processes several tiles sequentially to keep shuffle blocks large.
_TASKS_PER_CORE = 8

# Rows with a higher replication factor are repartitioned across the cluster before being replicated.
_MAX_LOCAL_REPLICAS = 32


class Tiling:
    """Partitioning plan that defines block counts per group and assigns tiles to tasks.

    ``sizes`` has one row per group, with its ``load`` (in full store blocks), ``product_blocks`` and
    ``catalogue_bytes`` (the size of its product codes). If full blocks would leave cores idle, each is
    split into up to ``max_splits`` blocks. Tiles with several equal-cost operations (``ops_per_tile``)
    are first replicated into ``lanes`` that run those operations in parallel. Provided no core is left
    idle, a task processes up to ``tiles_per_task`` tiles from one lane so that it can pre-aggregate
    their results before the shuffle.
    """

    def __init__(
        self,
        sizes: DataFrame,
        by: Sequence[str],
        max_splits: int,
        ops_per_tile: int = 1,
        tiles_per_task: int = 1,
    ):
        spark = sizes.sparkSession
        sizes = cut_lineage(sizes) if by else sizes
        load = col("load")
        product_blocks = col("product_blocks")
        agg_exprs = (
            F.sum(load * product_blocks),
            F.max(load),
            F.max(product_blocks),
            F.sum("catalogue_bytes"),
            estimate_table_bytes(sizes),
        )
        summary = (value or 1 for value in sizes.agg(F.count("*"), *agg_exprs).first())
        (
            num_groups,
            total_load,
            max_load,
            max_product_blocks,
            catalogue_bytes,
            sizes_table_bytes,
        ) = summary
        num_cores = spark.sparkContext.defaultParallelism

        self.by = tuple(by)
        self.small_catalogue = catalogue_bytes <= BROADCAST_BYTES.of(spark)
        self.lanes = min(
            ops_per_tile, math.ceil(num_cores / math.ceil(total_load / tiles_per_task))
        )
        # Add a small tolerance so that floating-point rounding never produces an extra block.
        load_per_core = total_load / math.ceil(num_cores / self.lanes) * 1.000001
        block_load = min(1.0, max(load_per_core, 1 / max_splits))
        if tiles_per_task > 1 and min(load_per_core, max_load) > 1:
            # Give every task the same number of tiles to avoid stragglers.
            block_load = load_per_core / math.ceil(load_per_core)
        self.most_blocks = {
            "store": math.ceil(max_load / block_load),
            "product": max_product_blocks,
        }
        self.fullest_block = min(max_load, block_load)
        num_tiles = math.ceil(total_load / block_load)
        num_tasks = min(
            num_tiles,
            max(
                math.ceil(num_tiles / tiles_per_task), math.ceil(num_cores / self.lanes)
            ),
        )
        max_tasks = max(
            _TASKS_PER_CORE * num_cores,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        # Each group starts at a hashed task offset; extra tasks reduce collisions between groups.
        self.tasks_per_lane = min(
            num_tasks + 2 * min(num_groups - 1, num_cores), max_tasks // self.lanes
        )
        self._tasks = self.tasks_per_lane * self.lanes
        block_counts = sizes.select(
            *by, ceil(load / block_load).alias("store_blocks"), product_blocks
        )
        self._counts = block_counts.where(col("store_blocks") * product_blocks > 0)
        self._small_counts = sizes_table_bytes <= BROADCAST_BYTES.of(spark)

    def with_block_counts(self, df: DataFrame) -> DataFrame:
        """Add ``store_blocks`` and ``product_blocks``, dropping rows from groups with no tiles."""
        if not self.by:
            return df.withColumns(
                {
                    f"{axis}_blocks": lit(count).cast("long")
                    for axis, count in self.most_blocks.items()
                }
            )
        return lookup_join(df, self._counts, self.by, "inner", small=self._small_counts)

    def to_tiles(self, df: DataFrame, axis: str) -> DataFrame:
        """Replicate each store or product row to every tile it belongs to."""
        opposite_axis = other_axis(axis)
        if self.most_blocks[opposite_axis] > _MAX_LOCAL_REPLICAS:
            df = df.repartition(self._tasks, axis)
        block_columns = block_id(axis).alias(f"{axis}_block"), explode_blocks(
            opposite_axis
        ).alias(f"{opposite_axis}_block")
        return self.with_block_counts(df).select("*", *block_columns)

    def route(self, df: DataFrame, offset: Column, *keys: str) -> DataFrame:
        """Repartition ``df`` by a new ``task`` column.

        Within each group and ``keys`` combination, tasks are assigned round-robin by ``offset``. Hashing the
        offsets would cause skew, leaving some tasks with several large tiles and others with none.
        """
        start = F.hash(lit(0), *self.by, *keys).cast("long")
        routed = df.select(
            "*", pmod(start + offset, lit(self._tasks)).cast("int").alias("task")
        )
        return routed.repartitionById(self._tasks, "task")


def keyed_schema(df: DataFrame, keys: Iterable[str], schema: str) -> str:
    """Prepend ``keys`` to the DDL ``schema``, replacing each ``{name}`` with that column's type in ``df``."""
    types = dict(df.dtypes)
    return ", ".join(
        [*(f"`{key}` {types[key]}" for key in keys), schema.format_map(types)]
    )


def other_axis(axis: str) -> str:
    return "product" if axis == "store" else "store"


def block_id(axis: str) -> Column:
    """Compute a row's block ID by hashing its code."""
    return pmod(xxhash64(axis), col(f"{axis}_blocks"))


def explode_blocks(axis: str) -> Column:
    """Generate one row per block ID along ``axis``."""
    return explode(sequence(lit(0), col(f"{axis}_blocks") - 1))
