"""The product catalogue: ``product``, ``description``, ``package`` and ``stock_type`` per package."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_distinct,
    lit,
    struct,
    when,
)

from nextcase.functions.columns import total
from nextcase.operators.joins import lookup_join

# Stock types of products that are available for sale.
STOCKED_TYPES = ("S", "D")

# Maps source column names in files and warehouse tables to internal names.
CATALOG_COLUMNS = {
    "master_sku_cd": "product",
    "master_sku_dsc": "description",
    "master_pkg_cd": "package",
    "stock_type_cd": "stock_type",
}


def filter_stocked(
    catalog: DataFrame, stock_types: Sequence[str] = STOCKED_TYPES
) -> DataFrame:
    """Return the rows whose stock type exactly matches one of ``stock_types``."""
    return catalog.where(_is_stocked(stock_types))


def distinct_codes(catalog: DataFrame) -> DataFrame:
    """Return each distinct product and package ``code`` as a string, with its ``kind``."""
    string_codes = catalog.select(
        col("product").cast("string"), col("package").cast("string")
    )
    return string_codes.unpivot([], ["product", "package"], "kind", "code").distinct()


def descriptions(catalog: DataFrame) -> DataFrame:
    """Return distinct (product, description) pairs, dropping null products but keeping null descriptions."""
    return (
        catalog.select("product", "description")
        .where(col("product").isNotNull())
        .distinct()
    )


def with_all_descriptions(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join ``description``, producing one row per distinct description, or one with null if there is none."""
    return lookup_join(df, descriptions(catalog), ["product"]).select(
        *df.columns, "description"
    )


def with_one_description(
    df: DataFrame, catalog: DataFrame, code: str = "product"
) -> DataFrame:
    """Left join ``description`` on the ``code`` column, taking the minimum per product to avoid duplicating rows."""
    lookup = catalog.groupBy(col("product").alias(code)).agg(
        F.min("description").alias("description")
    )
    return lookup_join(df, lookup, [code]).select(*df.columns, "description")


def description_coverage(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report each sold product's store count, total quantity and whether it has exactly one stocked description."""
    sales = (
        ratings.where(col("product").isNotNull())
        .groupBy("product")
        .agg(
            count_distinct("store").alias("stores"), total("quantity").alias("quantity")
        )
    )
    stocked_description = when(_is_stocked(STOCKED_TYPES), struct("description"))
    description_counts = catalog.groupBy("product").agg(
        count_distinct(stocked_description).alias("descriptions"),
        F.count(stocked_description["description"]).alias("_named"),
    )
    count = col("descriptions")
    status = (
        when(count.isNull(), "unlisted")
        .when(count == 0, "unstocked")
        .when(count > 1, "ambiguous")
        .when(col("_named") == 0, "unnamed")
        .otherwise("ok")
    )
    return sales.join(description_counts, "product", "left").select(
        *sales.columns,
        coalesce(count, lit(0)).alias("descriptions"),
        status.alias("status")
    )


def upsert_descriptions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace the descriptions of each product in ``updates`` with its stocked ones, removing it if it has none."""
    unchanged = existing.join(
        updates.select("product").distinct(), "product", "left_anti"
    )
    return unchanged.unionByName(descriptions(filter_stocked(updates)))


def diff_descriptions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each (product, description) pair in either table with its ``status``: added, removed or kept."""
    combined = before.withColumn("_new", lit(False)).unionByName(
        after.withColumn("_new", lit(True))
    )
    status = (
        when(bool_and("_new"), "added")
        .when(bool_or("_new"), "kept")
        .otherwise("removed")
    )
    return combined.groupBy("product", "description").agg(status.alias("status"))


def _is_stocked(stock_types: Sequence[str]) -> Column:
    return col("stock_type").isin(*stock_types)
