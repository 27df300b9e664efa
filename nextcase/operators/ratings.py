"""Transform sales rows into ratings.

A ratings table has ``store``, ``product``, ``raw_quantity``, ``quantity`` and ``rating``. Cleaning
steps update the quantity. Rating steps derive the rating from the quantity, so each overwrites the
previous one. All steps compose with ``DataFrame.transform`` and are recorded in the table's history.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    first,
    floor,
    greatest,
    least,
    log1p,
    percentile_approx,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from nextcase.functions.columns import any_null, finite, total
from nextcase.operators.history import (
    apply_step,
    get_transform_history,
    source_column,
    init_rating_columns,
)
from nextcase.operators.joins import lookup_join, with_group_values
from nextcase.operators.ranking import number_rows, values_at_ranks
from nextcase.session import cut_lineage, materialize_to_parquet

MARKET = ("market",)


@dataclass(frozen=True)
class Roles:
    """Names of the store, product, quantity and market columns in a sales table."""

    store: str = "tdlinx_store_cd"
    product: str = "master_pkg_sku_cd"
    quantity: str = "l90_ty_qty"
    market: str | None = None

    @property
    def codes(self) -> dict[str, str]:
        """The key columns, as a mapping from canonical name to source column name."""
        key_columns = {
            "market": self.market,
            "store": self.store,
            "product": self.product,
        }
        return {alias: name for alias, name in key_columns.items() if name is not None}

    def check(self, sales: DataFrame) -> None:
        """Raise if a mapped column is missing or the quantity isn't numeric. Names are case-insensitive."""
        column_types = {field.name.lower(): field.dataType for field in sales.schema}
        missing = [
            name
            for name in (*self.codes.values(), self.quantity)
            if name.lower() not in column_types
        ]
        if missing:
            raise ValueError(
                f"The sales table has no column {missing}; it has {sales.columns}"
            )
        if not isinstance(column_types[self.quantity.lower()], NumericType):
            raise TypeError(f"The quantity column {self.quantity!r} is not numeric")


SINGLE_MARKET_MAPPING = Roles()
PER_MARKET_MAPPING = Roles(market="mkt_cd")


def apply_column_mapping(
    sales: DataFrame, mapping: Roles = SINGLE_MARKET_MAPPING
) -> DataFrame:
    """Create a ratings table with one row per sales row. Non-finite quantities become null."""
    mapping.check(sales)
    key_columns = [col(name).alias(alias) for alias, name in mapping.codes.items()]
    return sales.select(
        *key_columns,
        *init_rating_columns(finite(col(mapping.quantity)), mapping.quantity),
    )


def sum_cells(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum quantities into one row, a *cell*, per store and product. Rows with null keys are dropped."""
    if get_transform_history(ratings):
        raise ValueError("Sum the cells before cleaning or rating them")
    keys = [*by, "store", "product"]
    summed = (
        ratings.where(~any_null(keys))
        .groupBy(*keys)
        .agg(total("raw_quantity").alias("raw_quantity"))
    )
    return summed.select(
        *keys, *init_rating_columns(col("raw_quantity"), source_column(ratings))
    )


def spool_cells(cells: DataFrame) -> DataFrame:
    """Materialize the result of `sum_cells` for reuse, writing only one of its three identical value columns."""
    materialized = materialize_to_parquet(cells.drop("quantity", "rating"))
    keys = [name for name in materialized.columns if name != "raw_quantity"]
    return materialized.select(
        *keys, *init_rating_columns(col("raw_quantity"), source_column(cells))
    )


def with_row_number(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a zero-based ``row_no``, ordered by store, product and quantity with nulls last."""
    order_by = [asc_nulls_last(name) for name in ("store", "product", "quantity")]
    return number_rows(ratings, order_by, "row_no", by).select(
        "row_no", *ratings.columns
    )


def replace_at_or_below(
    ratings: DataFrame, threshold: float = 0.0, value: float = 0.0
) -> DataFrame:
    """Set quantities at or below ``threshold`` to ``value``. The defaults zero out returns."""
    quantity = col("quantity")
    replaced = when(quantity <= threshold, float(value)).otherwise(quantity)
    return apply_step(
        ratings, "quantity", replaced, f"at or below {threshold:g} set to {value:g}"
    )


def clamp_bounds(
    ratings: DataFrame,
    lower: float = 0.1,
    upper: float = 0.1,
    ignore_zero: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's ``lower_bound`` and ``upper_bound``: the min and max after trimming both tails.

    Of ``n`` quantities, the ``floor(lower * n)`` smallest and ``floor(upper * n)`` largest form the tails,
    so the bounds are observed values and never interpolated.
    """
    _validate_tail_fractions(lower, upper)
    eligible = ratings.where(col("quantity") != 0) if ignore_zero else ratings
    rank_fns = {
        "lower_bound": lambda n: floor(n * float(lower)) + 1,
        "upper_bound": lambda n: n - floor(n * float(upper)),
    }
    return values_at_ranks(eligible, col("quantity"), rank_fns, by)


def estimate_clamp_bounds(
    ratings: DataFrame,
    lower: float = 0.1,
    upper: float = 0.1,
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Count non-zero quantities as ``n`` and estimate their bounds in one pass, within ``n/accuracy`` ranks."""
    _validate_tail_fractions(lower, upper)
    # Offset each percentile by an epsilon, so that a tail with a whole number of rows ends at the exact rank.
    percentiles = [lower + 1e-12, 1 - upper - 1e-12]
    bounds = percentile_approx("quantity", percentiles, accuracy)
    return (
        ratings.where(col("quantity") != 0)
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            bounds[0].alias("lower_bound"),
            bounds[1].alias("upper_bound"),
        )
    )


def winsorize(
    ratings: DataFrame,
    lower: float = 0.1,
    upper: float = 0.1,
    ignore_zero: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Clamp quantities to their group's `clamp_bounds`.

    Nulls are excluded when computing the bounds and left unchanged. With ``ignore_zero``, so are zeros.
    """
    ratings_with_bounds = with_group_values(
        ratings, clamp_bounds(ratings, lower, upper, ignore_zero, by), by
    )
    return clamp_to_bounds(
        ratings_with_bounds, ignore_zero, f"tails {lower:g} and {upper:g}"
    )


def clamp_to_bounds(
    df: DataFrame, ignore_zero: bool = True, bounds_label: str = "given bounds"
) -> DataFrame:
    """Clamp each quantity to its row's ``lower_bound`` and ``upper_bound``, then drop those columns."""
    quantity = col("quantity")
    should_clamp = quantity != 0 if ignore_zero else quantity.isNotNull()
    description = (
        f"{'non-zero' if ignore_zero else 'all'} values clamped at {bounds_label}"
    )
    clamped = when(should_clamp, _clamp(quantity)).otherwise(quantity)
    return apply_step(df, "quantity", clamped, description).drop(
        "lower_bound", "upper_bound"
    )


def clamp_effect(
    cells: DataFrame, lower: float = 0.1, upper: float = 0.1, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize clamping of each group's positive cells: bounds, cells changed and totals before and after."""
    cleaned = replace_at_or_below(cells)
    positive_quantity = when(col("quantity") > 0, col("quantity"))
    cells_with_bounds = with_group_values(
        cleaned, clamp_bounds(cleaned, lower, upper, by=by), by
    )
    return cells_with_bounds.groupBy(*by).agg(
        count(positive_quantity).alias("positives"),
        first("lower_bound").alias("lower_bound"),
        first("upper_bound").alias("upper_bound"),
        count_if(positive_quantity < col("lower_bound")).alias("raised"),
        count_if(positive_quantity > col("upper_bound")).alias("lowered"),
        total(positive_quantity).alias("total_before"),
        total(when(positive_quantity.isNotNull(), _clamp(positive_quantity))).alias(
            "total_after"
        ),
    )


def binary_rating(
    ratings: DataFrame,
    positive: float = 1.0,
    negative: float = 0.0,
    threshold: float = 0.0,
) -> DataFrame:
    """Set the rating to ``positive`` if the quantity exceeds ``threshold``, else ``negative`` (also for nulls)."""
    label = when(col("quantity") > threshold, float(positive)).otherwise(
        float(negative)
    )
    return apply_step(
        ratings, "rating", label, f"{positive:g} above {threshold:g}, else {negative:g}"
    )


def log_rating(ratings: DataFrame) -> DataFrame:
    """Rate by ``ln(1 + quantity)``; null where that is undefined."""
    return apply_step(ratings, "rating", log1p("quantity"), "ln(1 + quantity)")


def with_store_total(
    ratings: DataFrame, by: Sequence[str] = (), of: str = "raw_quantity"
) -> DataFrame:
    """Add ``store_total``, the per-store sum of the column ``of``; null if the store is null.

    Totals are joined back because a window would send all rows of a skewed key (a house account) to one task.
    """
    keys = [*by, "store"]
    totals = (
        ratings.where(~any_null(keys))
        .groupBy(*keys)
        .agg(total(of).alias("store_total"))
    )
    return lookup_join(ratings.drop("store_total"), cut_lineage(totals), keys)


def store_share_rating(
    ratings: DataFrame, by: Sequence[str] = (), of: str = "raw_quantity"
) -> DataFrame:
    """Add ``store_total`` and set the rating to the quantity's share of it, or null if the total is 0.

    By default the total uses raw quantities, so shares need not sum to 1. With ``of="quantity"`` they do.
    """
    share = try_divide("quantity", "store_total") + 0.0
    return apply_step(
        with_store_total(ratings, by, of), "rating", share, f"share of the store's {of}"
    )


def prepare_training_ratings(
    sales: DataFrame, mapping: Roles = SINGLE_MARKET_MAPPING
) -> DataFrame:
    """Run the standard preprocessing, per market if mapped: sum, zero out returns, winsorize, log-transform.

    The sales are read and shuffled once, and the result is cheap to read again.
    """
    by = MARKET if mapping.market else ()
    return (
        apply_column_mapping(sales, mapping)
        .transform(sum_cells, by)
        .transform(spool_cells)
        .transform(replace_at_or_below)
        .transform(winsorize, by=by)
        .transform(log_rating)
    )


def _clamp(quantity: Column) -> Column:
    return greatest("lower_bound", least(quantity, "upper_bound"))


def _validate_tail_fractions(lower: float, upper: float) -> None:
    if not (0 <= lower < 1 and 0 <= upper < 1):
        raise ValueError(
            f"Tail fractions must be at least 0 and below 1, got {lower} and {upper}"
        )
