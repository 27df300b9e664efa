"""The sparse store-by-product rating matrix as DataFrames: key dictionaries, coordinate entries and shape."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from nextcase.functions.columns import any_null, total
from nextcase.operators.joins import (
    lookup_join,
    repartition_by_row_count,
    with_group_values,
)
from nextcase.operators.ranking import number_rows
from nextcase.session import materialize_to_parquet

AXES = ("store", "product")

# Theta sketches retain 2^14 hashes: exact up to that many distinct values, and within about 1% beyond.
_SKETCH_SIZE_LOG2 = 14


class DuplicatePairError(ValueError):
    """Raised when a (store, product) pair occurs more than once in the matrix input."""


class UnknownStoreError(ValueError):
    """Raised when a store code has no row in the matrix."""


@dataclass(frozen=True)
class RatingMatrix:
    """Non-zero ``entries`` indexed by ``store_idx`` and ``product_idx``, with a key dictionary for each axis."""

    entries: DataFrame
    stores: DataFrame
    products: DataFrame
    by: tuple[str, ...] = ()

    def with_shape(self) -> DataFrame:
        """Return the entries with ``n_stores`` and ``n_products``, which include empty rows and columns."""
        result = self.entries
        for dictionary, name in (
            (self.stores, "n_stores"),
            (self.products, "n_products"),
        ):
            result = with_group_values(
                result,
                dictionary.groupBy(*self.by).agg(count("*").alias(name)),
                self.by,
            )
        return result

    def decode(self, coordinates: DataFrame) -> DataFrame:
        """Look up the store and product codes for rows with ``store_idx`` and ``product_idx``."""
        with_products = lookup_join(
            coordinates, self.products, [*self.by, "product_idx"], "inner"
        )
        return lookup_join(with_products, self.stores, [*self.by, "store_idx"], "inner")

    def confidence(self, alpha: float) -> DataFrame:
        """Return the confidence matrix, ``alpha * rating``, in the product-by-store layout that solvers expect."""
        return self.entries.select(
            *self.by,
            col("product_idx").alias("row_idx"),
            col("store_idx").alias("col_idx"),
            (col("rating") * float(alpha)).alias("confidence"),
        )


def build_key_dictionary(
    ratings: DataFrame, axis: str, by: Sequence[str] = ()
) -> DataFrame:
    """Map the distinct codes of one axis to a zero-based ``<axis>_idx`` in sorted order."""
    codes = _drop_null_keys(ratings, by).select(*by, axis).distinct()
    return number_rows(codes, [axis], f"{axis}_idx", by)


def unpivot_axes(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot ``store`` and ``product`` into ``axis`` and a string ``code``, producing two rows per input row."""
    string_codes = df.withColumns({axis: col(axis).cast("string") for axis in AXES})
    return string_codes.unpivot(list(id_cols), list(AXES), "axis", "code")


def codes_by_axis(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct stores and products as ``axis`` and ``code``, computed in one pass."""
    return unpivot_axes(_drop_null_keys(ratings, by), by).distinct()


def rating_matrix(
    ratings: DataFrame, by: Sequence[str] = (), repeated: str = "refuse"
) -> RatingMatrix:
    """Build the rating matrix. Null ratings are treated as 0, and rows with a null key are dropped.

    ``repeated`` controls how duplicate pairs are handled: ``"refuse"`` raises
    `DuplicatePairError`, ``"sum"`` sums their ratings, and ``"absent"`` assumes there are none.
    """
    if repeated not in ("refuse", "sum", "absent"):
        raise ValueError(
            f"repeated must be 'refuse', 'sum' or 'absent', got {repeated!r}"
        )
    keys = [*by, *AXES]
    cells = _drop_null_keys(ratings, by).select(*keys, "rating")
    if repeated == "sum":
        cells = materialize_to_parquet(
            cells.groupBy(*keys).agg(total("rating").alias("rating"))
        )
    elif repeated == "refuse":
        duplicate = (
            find_duplicate_pairs(cells, by, of="rating")
            .select(*keys, "row_count")
            .first()
        )
        if duplicate:
            raise DuplicatePairError(
                f"A pair occurs more than once: {duplicate.asDict()}"
            )
    stores, products = (build_key_dictionary(cells, axis, by) for axis in AXES)
    entries = lookup_join(
        cells.where(col("rating") != 0), products, [*by, "product"], "inner"
    )
    entries = lookup_join(entries, stores, [*by, "store"], "inner")
    return RatingMatrix(
        entries.select(*by, "store_idx", "product_idx", "rating"),
        stores,
        products,
        tuple(by),
    )


def with_store_index(
    requests: DataFrame, stores: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each request's ``store_idx`` from the ``stores`` dictionary, and a ``known`` flag for matches."""
    joined = lookup_join(requests, stores, [*by, "store"])
    return joined.select(
        *requests.columns, "store_idx", col("store_idx").isNotNull().alias("known")
    )


def get_store_index(stores: DataFrame, code: str | int) -> int:
    """Return a store's row index from a single market's dictionary, or raise `UnknownStoreError`."""
    row = stores.where(col("store") == code).first()
    if row is None:
        raise UnknownStoreError(f"Unknown store {code!r}")
    return row["store_idx"]


def find_duplicate_pairs(
    ratings: DataFrame, by: Sequence[str] = (), of: str = "quantity"
) -> DataFrame:
    """Return duplicate (store, product) pairs with summary statistics for the column ``of``."""
    return (
        repartition_by_row_count(_drop_null_keys(ratings, by), [*by, *AXES])
        .groupBy(*by, *AXES)
        .agg(
            count("*").alias("row_count"),
            count_distinct(of).alias("distinct_quantities"),
            F.min(of).alias("smallest"),
            F.max(of).alias("largest"),
            total(of).alias("total"),
        )
        .where(col("row_count") > 1)
    )


def profile_matrix(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report each group's matrix shape, density, inactive stores and products, and maximum purchases per store."""
    axis_counts = (
        unpivot_axes(cells.withColumn("_bought", col("quantity") > 0), [*by, "_bought"])
        .groupBy(*by, "axis", "code")
        .agg(count("*").alias("_cells"), count_if("_bought").alias("_positives"))
    )
    is_store = col("axis") == "store"
    is_inactive = col("_positives") == 0
    n_stores = count_if(is_store)
    n_products = count_if(~is_store)
    store_positives = when(is_store, col("_positives"))
    return axis_counts.groupBy(*by).agg(
        n_stores.alias("stores"),
        n_products.alias("products"),
        F.sum(when(is_store, col("_cells"))).alias("cells"),
        F.sum(store_positives).alias("positives"),
        try_divide(F.sum(store_positives), n_stores * n_products).alias("density"),
        count_if(is_store & is_inactive).alias("idle_stores"),
        count_if(~is_store & is_inactive).alias("idle_products"),
        F.max(store_positives).alias("widest_store"),
    )


def estimate_cardinality(ratings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate distinct stores, products and pairs per group, plus a grand total row with null group keys.

    Runs in one pass and shuffles only fixed-size theta sketches. These retain the smallest hashes seen,
    so estimates are unaffected by duplicate rows or row order.
    """
    hashes = {
        "stores": xxhash64("store"),
        "products": xxhash64("product"),
        "pairs": xxhash64(*AXES),
    }
    per_group = (
        _drop_null_keys(ratings, by)
        .groupBy(*by)
        .agg(
            count("*").alias("row_count"),
            *(
                theta_sketch_agg(key_hash, _SKETCH_SIZE_LOG2).alias(name)
                for name, key_hash in hashes.items()
            ),
        )
    )
    overall = per_group.agg(
        total("row_count").alias("row_count"),
        *(theta_union_agg(name, _SKETCH_SIZE_LOG2).alias(name) for name in hashes),
    )
    return (
        per_group.unionByName(overall, allowMissingColumns=True)
        .withColumns({name: theta_sketch_estimate(name) for name in hashes})
        .withColumn("grid_size", col("stores") * col("products"))
    )


def _drop_null_keys(ratings: DataFrame, by: Sequence[str]) -> DataFrame:
    return ratings.where(~any_null([*by, *AXES]))
