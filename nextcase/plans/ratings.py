"""Queries that clean quantities and convert them to ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextcase.operators.history import (
    get_transform_history,
    trace_steps,
    with_step_metadata,
)
from nextcase.operators.ratings import (
    MARKET,
    SINGLE_MARKET_MAPPING,
    binary_rating,
    apply_column_mapping,
    clamp_effect,
    estimate_clamp_bounds,
    log_rating,
    with_row_number,
    replace_at_or_below,
    store_share_rating,
    winsorize,
)
from nextcase.session import new_work_folder
from nextcase.sources.dataset import Dataset
from nextcase.sources.tables import MarketTable, Table
from nextcase.sources.warehouse import read_table


def sorted_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read home market sales from a temp view, apply the column mapping and number the rows in sorted order."""
    Dataset(spark, data_dir).table("home_depletions").createOrReplaceTempView(
        "nextcase_home_depletions"
    )
    sales = apply_column_mapping(
        read_table(spark, "nextcase_home_depletions"), SINGLE_MARKET_MAPPING
    )
    return with_row_number(sales.drop("raw_quantity"))


def threshold_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set negative quantities (returns) to 0 and add ``custom_quantity``, with values up to one case set to -1."""
    sales = Dataset(spark, data_dir).market_sales().rows()
    thresholded = replace_at_or_below(sales, threshold=1, value=-1)
    with_custom_quantity = thresholded.withColumns(
        {"custom_quantity": col("quantity"), "quantity": col("raw_quantity")}
    )
    return replace_at_or_below(with_custom_quantity).drop("rating")


def winsorize_nonzero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize the top and bottom 10% of the home market's non-zero quantities."""
    return winsorize(Dataset(spark, data_dir).home_sales().rows()).drop("rating")


def winsorize_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize quantities within each market, treating zeros like any other value."""
    return winsorize(
        Dataset(spark, data_dir).market_sales().rows(), ignore_zero=False, by=MARKET
    ).drop("rating")


def rating_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each sales row 1 for a purchase, else 0, and add ``custom_rating``: 2 above two cases, else -2."""
    sales = Dataset(spark, data_dir).market_sales().rows()
    custom_ratings = binary_rating(sales, positive=2, negative=-2, threshold=2)
    return binary_rating(
        custom_ratings.withColumn("custom_rating", col("rating"))
    ).drop("quantity")


def rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-scaled ratings from the home market's uncleaned quantities."""
    return log_rating(Dataset(spark, data_dir).home_sales().rows()).drop("quantity")


def rating_store_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set negative quantities (returns) to 0, then rate each row by its share of the store's raw total."""
    sales = replace_at_or_below(Dataset(spark, data_dir).market_sales().rows())
    shares = store_share_rating(sales, MARKET)
    return shares.select(
        "market",
        "store",
        "product",
        "raw_quantity",
        "quantity",
        "store_total",
        "rating",
    )


def market_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training ratings partitioned by market and read them back."""
    table = MarketTable(spark, new_work_folder(spark, "ratings"))
    table.write(Dataset(spark, data_dir).market_sales().ratings())
    return table.read()


def market_clamp_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's outlier bounds, clamped cell counts and total quantity before and after clamping."""
    return clamp_effect(
        Dataset(spark, data_dir).market_sales().stored_cells(), by=MARKET
    )


def approx_clamp_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's outlier bounds from its raw positive quantities in a single pass."""
    sales = Dataset(spark, data_dir).market_sales().rows()
    return estimate_clamp_bounds(
        sales.where(col("market").isNotNull() & (col("quantity") > 0)), by=MARKET
    )


def transformation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a saved ratings table's transformation steps, each with its changed row count and resulting total."""
    sales = (
        Dataset(spark, data_dir).home_sales().rows().where(col("quantity").isNotNull())
    )
    ratings, step_metrics = trace_steps(
        sales, [replace_at_or_below, winsorize, binary_rating, log_rating]
    )
    table = Table(spark, new_work_folder(spark, "ratings"))
    table.write(ratings)
    steps = with_step_metadata(step_metrics, get_transform_history(table.read()))
    return steps.select(
        "step_no", "target", "source_column", "note", "changed_rows", "total"
    )
