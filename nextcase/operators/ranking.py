"""Exact ranking over groups of any size, without sorting a whole group in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    log2,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from nextcase.operators.joins import equi_join, with_group_values
from nextcase.session import materialize_to_parquet

# Values in the same bucket differ by less than about one part in 24,000.
_BUCKETS_PER_DOUBLING = 16_384


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive zero-based row numbers within each group, in the given order.

    The rows are globally sorted and materialized. A row's number is its position within its
    partition plus its group's row count in earlier partitions.
    """
    # Use the input partition ID as the last sort key, so that skewed keys can be split across partitions.
    sorted_df = materialize_to_parquet(
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*by, *order_by, "_origin")
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_place"),
        )
    )
    cumulative_window = Window.partitionBy(*by).orderBy("_range")
    preceding_count = F.sum("_rows").over(cumulative_window) - col("_rows")
    offsets = (
        sorted_df.groupBy(*by, "_range")
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(*by, "_range", (preceding_count - col("_first")).alias("_shift"))
    )
    joined_df = with_group_values(sorted_df, offsets, [*by, "_range"])
    return joined_df.select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def values_at_ranks(
    df: DataFrame,
    value: Column,
    rank_fns: Mapping[str, Callable[[Column], Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's exact values at the given ranks, ignoring nulls.

    ``rank_fns`` maps each output column to a function from the group's count to a rank, where 1 is
    the smallest value. Rows are counted per distinct value and then per narrow bucket of values,
    so only the buckets that contain a target rank need to be sorted.
    """
    histogram = (
        df.groupBy(*by, value.alias("_value"))
        .agg(count("*").alias("_rows"))
        .where(col("_value").isNotNull())
        .withColumn("_bucket", _log_bucket(col("_value")))
    )
    target_ranks = {name: rank_fn(col("_count")) for name, rank_fn in rank_fns.items()}
    group_window = Window.partitionBy(*by)
    offset = col("_before")
    bucket_size = col("_inside")
    target_buckets = (
        histogram.groupBy(*by, "_bucket")
        .agg(F.sum("_rows").alias("_inside"))
        .withColumn(
            "_before",
            F.sum(bucket_size).over(group_window.orderBy("_bucket")) - bucket_size,
        )
        .withColumn("_count", F.sum(bucket_size).over(group_window))
        .where(
            exists(
                array(*target_ranks.values()),
                lambda rank: rank.between(offset + 1, offset + bucket_size),
            )
        )
    )
    cumulative_count = offset + F.sum("_rows").over(
        Window.partitionBy(*by, "_bucket").orderBy("_value")
    )
    agg_exprs = [
        F.min(when(col("_reached") >= rank, col("_value"))).alias(name)
        for name, rank in target_ranks.items()
    ]
    candidates = equi_join(
        histogram, target_buckets, [*by, "_bucket"], "inner", nulls_match=True
    )
    return (
        candidates.withColumn("_reached", cumulative_count).groupBy(*by).agg(*agg_exprs)
    )


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int | Column,
    output_col: str = "rank",
) -> DataFrame:
    """Return each group's top ``limit`` rows, ranked from 1. Spark applies the limit before the shuffle."""
    # A leading hash lets the sort resolve most comparisons without comparing the full keys.
    rank = row_number().over(
        Window.partitionBy(*([xxhash64(*by), *by] if by else [])).orderBy(*order_by)
    )
    return df.withColumn(output_col, rank).where(col(output_col) <= limit)


def _log_bucket(value: Column) -> Column:
    """Map a finite value to a monotonic log-scale bucket. Adding 1,075 makes every double's exponent positive."""
    magnitude = ceil((log2(F.abs(value)) + 1075) * _BUCKETS_PER_DOUBLING)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
