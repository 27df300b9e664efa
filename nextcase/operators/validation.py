"""Data quality checks to run on a raw sales table before training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit, when

from nextcase.functions.columns import any_null, finite, total
from nextcase.operators.joins import lookup_join
from nextcase.operators.ratings import Roles

_STORE_CODE_PATTERN = r"\A[0-9]{7}\z"


def has_null_code(mapping: Roles) -> Column:
    """Return whether any key column of a sales row is null."""
    return any_null(mapping.codes.values())


def null_code_reason(mapping: Roles) -> Column:
    """Return a message listing the codes that are null in a row."""
    return concat_ws(
        ", ",
        *(
            when(col(name).isNull(), f"no {role}")
            for role, name in mapping.codes.items()
        ),
    )


def count_validation_errors(
    sales: DataFrame, catalog: DataFrame, mapping: Roles
) -> DataFrame:
    """Count total rows and rows failing each check, per market. A row may fail several checks."""
    mapping.check(sales)
    products = (
        catalog.select(col("product").alias(mapping.product))
        .distinct()
        .withColumn("_listed", lit(True))
    )
    # Count duplicates first, which also keeps copies of a heavily duplicated row out of the shuffle.
    deduped = lookup_join(
        sales.groupBy(*sales.columns).agg(count("*").alias("_copies")),
        products,
        [mapping.product],
    )
    quantity = finite(col(mapping.quantity))
    error_conditions = {
        "null_code_rows": has_null_code(mapping),
        "missing_rows": quantity.isNull(),
        "negative_rows": quantity < 0,
        "zero_rows": quantity == 0,
        "odd_store_rows": ~col(mapping.store).cast("string").rlike(_STORE_CODE_PATTERN),
        "unlisted_rows": col(mapping.product).isNotNull() & col("_listed").isNull(),
    }
    group_cols = [col(mapping.market).alias("market")] if mapping.market else []
    return deduped.groupBy(*group_cols).agg(
        total("_copies").alias("total_rows"),
        *(
            total(when(condition, col("_copies"))).alias(name)
            for name, condition in error_conditions.items()
        ),
        total(col("_copies") - 1).alias("repeated_rows"),
    )
