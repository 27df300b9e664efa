"""Queries that create holdout splits and evaluate models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextcase.operators.backtests import (
    backtest_offers,
    compare_rating_schemes,
    predict_held_out,
)
from nextcase.operators.blending import final_errors, running_errors
from nextcase.operators.deliveries import CELL_KEYS, STORE_KEYS, delivered_pairs
from nextcase.operators.evaluation import adoption_ranks, grid_rmse, rmse, store_rmse
from nextcase.operators.holdout import (
    assign_holdout_splits,
    filter_positive_cells,
    split,
)
from nextcase.operators.joins import KeyFilter
from nextcase.operators.model import compute_coverage
from nextcase.operators.offers import (
    filter_purchases,
    top_products,
    compute_offer_uptake,
)
from nextcase.operators.parameters import Params
from nextcase.operators.ratings import MARKET
from nextcase.session import cut_lineage, new_work_folder, materialize_to_parquet
from nextcase.sources.dataset import Dataset
from nextcase.sources.warehouse import create_table

log = logging.getLogger(__name__)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the home market's cells, holding out exactly 30% of the positive ones from the training set."""
    return split(
        Dataset(spark, data_dir)
        .home_sales()
        .stored_cells()
        .select("store", "product", "rating")
    )


def market_holdout_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create 30 independent splits per market and label each positive cell with the splits that hold it out."""
    cells = materialize_to_parquet(
        filter_positive_cells(Dataset(spark, data_dir).market_sales().cells()).select(
            *CELL_KEYS, "rating"
        )
    )
    return assign_holdout_splits(cells, repeats=30, by=MARKET).withColumnRenamed(
        "rating", "quantity"
    )


def rmse_observed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved models' RMSE per store over observed cells, to find the stores with the worst fit."""
    dataset = Dataset(spark, data_dir)
    return store_rmse(dataset.models(), dataset.market_sales().ratings())


def rmse_full_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's RMSE over all store-product pairs, as in a hyperparameter search."""
    dataset = Dataset(spark, data_dir)
    return grid_rmse(dataset.models(), dataset.market_sales().ratings())


def saved_search_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved fit's RMSE with running averages across repeats, and flag the best candidate."""
    dataset = Dataset(spark, data_dir)
    errors = grid_rmse(dataset.trial_fits(), dataset.home_sales().ratings())
    running_rmse = cut_lineage(
        running_errors(errors.select("param_id", "repeat_no", "rmse"))
    )
    return running_rmse.join(
        final_errors(running_rmse).select("param_id", "is_best"), "param_id"
    )


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each saved model's staleness by counting missing codes and codes that are no longer in use."""
    dataset = Dataset(spark, data_dir)
    return compute_coverage(dataset.models(), dataset.market_sales().rows())


def offer_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of offers followed by a delivery, for stores in the delivery feed."""
    dataset = Dataset(spark, data_dir)
    store_filter = KeyFilter(dataset.lines(), STORE_KEYS)
    offers = top_products(
        dataset.models().for_stores(store_filter),
        store_filter.narrow(filter_purchases(dataset.market_sales().cells())),
    )
    return compute_offer_uptake(offers, delivered_pairs(dataset.lines()), MARKET)


def later_purchase_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how highly each saved model ranked the products that stores later bought for the first time."""
    dataset = Dataset(spark, data_dir)
    return adoption_ranks(
        dataset.models(),
        filter_positive_cells(dataset.market_sales().cells()),
        delivered_pairs(dataset.lines()),
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and percentile of every home market purchase from a model trained with a 30% holdout.

    The holdout RMSE is logged and saved alongside the predictions.
    """
    work_dir = new_work_folder(spark, "holdout")
    ratings = Dataset(spark, data_dir).home_sales().ratings()
    predictions = create_table(predict_held_out(ratings), f"{work_dir}/predictions")
    metrics = create_table(
        rmse(predictions.where(col("held_out"))), f"{work_dir}/error"
    ).first()
    log.info("RMSE over %d held-out ratings: %s", metrics["cells"], metrics["rmse"])
    return predictions


def rating_scheme_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare binary, logarithmic and store-share ratings on the same home market holdout set."""
    cells = Dataset(spark, data_dir).home_sales().stored_cells()
    return compare_rating_schemes(
        cells, Params(alpha=10, factors=10, regularization=0.1)
    )


def year_over_year_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ten offers per home market store from last year's quantities and flag those bought this year."""
    sales = Dataset(spark, data_dir).home_sales()
    return backtest_offers(sales.last_year().ratings(), sales.cells(), n=10)
