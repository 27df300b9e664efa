"""Exact-size random samples of positive ratings to hold out from training.

Each cell is hashed on the seed, its store and product codes and the repeat number, and the cells with
the smallest hashes are held out. The sample is therefore independent of row order and partitioning,
and deterministic across task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    raise_error,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from nextcase.operators.joins import with_group_values
from nextcase.operators.ranking import number_rows


@dataclass(frozen=True)
class Holdout:
    """Settings for holding out ``ceil(fraction * n)`` of the ``n`` ratings strictly above ``threshold``."""

    fraction: float = 0.3
    threshold: float = 0.0
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.fraction <= 1:
            raise ValueError(f"fraction must be between 0 and 1, got {self.fraction}")
        if self.threshold < 0:
            raise ValueError(
                "A negative threshold would make absent pairs count as purchases"
            )


def filter_positive_cells(cells: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Return the cells whose rating is strictly above ``threshold``."""
    return cells.where(col("rating") > threshold)


def assign_holdout_splits(
    cells: DataFrame, repeats: int, holdout: Holdout = Holdout(), by: Sequence[str] = ()
) -> DataFrame:
    """Add ``held_out_in``, the repeats in which the cell is held out, and the group's ``sample_size``.

    Repeats are sampled independently. ``cells`` is read three times, so materialize it if it is expensive.
    """
    cutoffs = _compute_hash_cutoffs(
        filter_positive_cells(cells, holdout.threshold), repeats, holdout, by
    )
    # Build one expression per repeat, because Spark cannot generate code for a lambda over the cutoffs.
    repeat_exprs = [
        when(_sampling_hash(lit(n)) <= col("_cutoffs")[n], n).otherwise(-1)
        for n in range(repeats)
    ]
    held_out_in = when(
        col("rating") > holdout.threshold, array_remove(array(*repeat_exprs), -1)
    )
    return with_group_values(_with_cell_hash(cells, holdout), cutoffs, by).select(
        *cells.columns,
        held_out_in.otherwise(array()).alias("held_out_in"),
        coalesce("sample_size", lit(0)).alias("sample_size"),
    )


def split(
    cells: DataFrame, holdout: Holdout = Holdout(), by: Sequence[str] = ()
) -> DataFrame:
    """Add ``held_out``, ``train_rating`` and ``sample_size`` for one train/test split; ``rating`` is the test set."""
    split_cells = assign_holdout_splits(cells, 1, holdout, by).withColumn(
        "held_out", F.size("held_out_in") > 0
    )
    return mask_held_out(split_cells).select(
        *cells.columns, "held_out", "train_rating", "sample_size"
    )


def assign_folds(cells: DataFrame, folds: int, seed: int = 0) -> DataFrame:
    """Assign a random ``fold`` to each positive cell and null to the rest. Fold sizes differ by at most one."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, got {folds}")
    order = [xxhash64(lit(seed).cast("long"), "store", "product"), "store", "product"]
    assigned = number_rows(filter_positive_cells(cells), order, "fold").withColumn(
        "fold", (col("fold") % folds).cast("int")
    )
    return assigned.unionByName(
        cells.where(coalesce("rating", lit(0)) <= 0), allowMissingColumns=True
    )


def mask_held_out(cells: DataFrame) -> DataFrame:
    """Add ``train_rating``: 0 where ``held_out``, else the rating, so the matrix keeps its shape."""
    return cells.withColumn(
        "train_rating", when(col("held_out"), 0.0).otherwise(col("rating"))
    )


def sample_sizes(
    cells: DataFrame, holdout: Holdout = Holdout(), by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's number of ``positives`` and its holdout ``sample_size``."""
    size = ceil(count("*") * float(holdout.fraction))
    positives = filter_positive_cells(cells, holdout.threshold)
    return positives.groupBy(*by).agg(
        count("*").alias("positives"), size.alias("sample_size")
    )


def _compute_hash_cutoffs(
    positives: DataFrame, repeats: int, holdout: Holdout, by: Sequence[str]
) -> DataFrame:
    """Compute the largest held-out sampling hash for each group and repeat.

    Hashes are uniform, so the normalized cutoff lies within ``5/sqrt(n)`` of ``fraction`` except with probability
    below 1e-21 (Hoeffding's inequality). Hashes below this interval are just counted, and only the roughly
    ``10*sqrt(n)`` inside it are sorted. A cutoff outside the interval, or a tie at the cutoff, fails the job
    rather than returning an inexact sample.
    """
    sizes = sample_sizes(positives, holdout, by).where(col("sample_size") > 0)
    sample_hash = _sampling_hash(col("repeat_no"))
    offset = sample_hash / 2.0**64 + 0.5 - holdout.fraction
    margin = 5 / sqrt("positives") + 1 / col("positives")
    keys = [*by, "sample_size", "repeat_no"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(asc_nulls_first("_draw"))
    )
    cutoff = F.max(when(col("_reached") == col("sample_size"), col("_draw")))
    no_cutoff_error = raise_error(
        "No exact sample with this seed; does a store and product occur more than once?"
    )
    return (
        with_group_values(_with_cell_hash(positives, holdout), sizes, by)
        .withColumn("repeat_no", explode(sequence(lit(0), lit(repeats - 1))))
        .where(offset <= margin)
        .groupBy(*keys, when(offset >= -margin, sample_hash).alias("_draw"))
        .count()
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(coalesce(cutoff, no_cutoff_error).alias("cutoff"))
        .groupBy(*by, "sample_size")
        .agg(
            sort_array(collect_list(struct("repeat_no", "cutoff")))["cutoff"].alias(
                "_cutoffs"
            )
        )
    )


def _sampling_hash(repeat_no: Column) -> Column:
    return xxhash64("_cell", repeat_no)


def _with_cell_hash(cells: DataFrame, holdout: Holdout) -> DataFrame:
    return cells.withColumn(
        "_cell", xxhash64(lit(holdout.seed).cast("long"), "store", "product")
    )
