"""Broadcast and salted joins for data with skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from nextcase.limits import BROADCAST_BYTES, ROWS_PER_KEY, ROWS_PER_TASK
from nextcase.session import cut_lineage

# Any key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows and is not salted.
_MAX_HOT_KEYS = 10_000

# Floating-point types are excluded because their values may differ slightly when a lost task is recomputed.
_HASHED_TYPES = (IntegralType, StringType, BinaryType)


def estimate_table_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    return coalesce(
        F.sum(_estimate_value_bytes(struct(*df.columns), df.schema)), lit(0)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast limit."""
    return df.agg(estimate_table_bytes(df)).first()[0] <= BROADCAST_BYTES.of(
        df.sparkSession
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    small: bool | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    Uses a broadcast join if the lookup table is small enough and a salted join otherwise.
    Pass ``small`` to skip the size check when its result is already known.
    """
    if small is None:
        small = fits_broadcast(lookup)
    if small:
        return equi_join(df, broadcast(lookup), on, how, nulls_match)
    return salted_join(df, lookup, on, how, nulls_match=nulls_match)


class KeyFilter:
    """Filters large tables by a set of keys, such as one batch's stores, that is materialized and sized once."""

    def __init__(self, df: DataFrame, on: Sequence[str]):
        self.keys = cut_lineage(df.select(*on).distinct())
        self._side = broadcast(self.keys) if fits_broadcast(self.keys) else self.keys

    def narrow(self, df: DataFrame) -> DataFrame:
        """Keep rows that match a key (semi join). Assumes no key skew; a small key set avoids a shuffle."""
        return df.join(self._side, self.keys.columns, "left_semi")

    def exclude(self, df: DataFrame) -> DataFrame:
        """Drop rows that match a key (anti join)."""
        return df.join(self._side, self.keys.columns, "left_anti")


def with_group_values(df: DataFrame, values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Materialize ``values``, which has one row per group, and join it to ``df`` with null-safe group keys."""
    values = cut_lineage(values)
    if by:
        return lookup_join(df, values, by, nulls_match=True)
    values_struct = values.select(struct(*values.columns)).scalar()
    return df.withColumn("_values", values_struct).select(*df.columns, "_values.*")


def repartition_by_row_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``df`` and repartition it by nearly unique ``keys`` into bounded-size partitions before a ``groupBy``.

    Otherwise Spark would partially aggregate each whole input file in memory, which saves nothing with such keys.
    """
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(df.count() / ROWS_PER_TASK.of(spark)),
    )
    return df.repartition(n_partitions, *keys)


def equi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Join on columns with the same names, using null-safe equality if ``nulls_match`` is true."""
    if not nulls_match:
        return left.join(right, list(on), how)
    aliases = {name: f"_right_{name}" for name in on}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    counted: str | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join by salting each hot key of ``df`` in proportion to its row count, replicating only its ``lookup`` rows.

    Detecting hot keys requires a scan of ``df``. To skip it, set ``counted`` to a ``lookup`` column holding each
    key's approximate row count in ``df``. In that case ``lookup`` must have one row per key.
    """
    counts = (
        lookup.select(*on, col(counted).alias("_rows"))
        if counted
        else _key_counts(df, on)
    )
    hot_keys = cut_lineage(
        counts.select(
            *on, ceil(col("_rows") / ROWS_PER_KEY.of(df.sparkSession)).alias("_salts")
        )
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"), *on)
        .limit(_MAX_HOT_KEYS)
    )
    if hot_keys.isEmpty():
        return equi_join(df, lookup, on, how, nulls_match)
    n_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = equi_join(
            side, broadcast(hot_keys), on, "left", nulls_match=True
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")

    # The row hash distributes a hot key that arrives in one partition, and the partition ID distributes duplicates.
    # Both are deterministic, so a retried task gets the same salts.
    hash_cols = [
        df[i]
        for i, field in enumerate(df.schema)
        if isinstance(field.dataType, _HASHED_TYPES)
    ]
    row_salt = pmod(
        F.hash(lit(0), *hash_cols).cast("long") + spark_partition_id(), n_salts
    )
    exploded_salts = explode(sequence(lit(0), n_salts - 1))
    joined = equi_join(
        add_salt(df, row_salt),
        add_salt(lookup, exploded_salts),
        [*on, "_salt"],
        how,
        nulls_match,
    )
    return joined.drop("_salt")


def _key_counts(df: DataFrame, on: Sequence[str]) -> DataFrame:
    return df.groupBy(*on).agg(count("*").alias("_rows"))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    word_size = lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            word_size,
        )
    if isinstance(kind, (StringType, BinaryType)):
        payload_size = octet_length(value)
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        payload_size = word_size * array_size(value)
    elif isinstance(kind, ArrayType):
        payload_size = aggregate(
            value,
            word_size,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
    else:
        return word_size
    return word_size + coalesce(payload_size, lit(0))
