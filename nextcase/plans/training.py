"""Queries that fit, tune and publish models."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode

from nextcase.jobs.cross_validation import cross_validate
from nextcase.jobs.intake import write_period_totals
from nextcase.jobs.publishing import publish_best_fit
from nextcase.jobs.search import SavedSearch, Search, run_search, work_list
from nextcase.jobs.training import train_markets, train_until_converged
from nextcase.jobs.tuning import (
    FULL_SEARCH,
    MAIN_MARKETS,
    QUICK_SEARCH,
    run_per_market,
    run_single_market,
)
from nextcase.operators.als import fit_model, fold_in, refit
from nextcase.operators.model import vectors_with_support
from nextcase.operators.parameters import Params
from nextcase.operators.ratings import MARKET
from nextcase.session import new_work_folder
from nextcase.sources.dataset import Dataset
from nextcase.sources.models import load_model, save_model
from nextcase.sources.tables import MarketTable, Table

# Hyperparameters used to update the production models.
SERVICE_PARAMS = Params(alpha=10, regularization=0.1, iterations=10)


def single_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the home market over four candidates and publish all scores with product descriptions."""
    dataset = Dataset(spark, data_dir)
    catalog = dataset.restore_files("catalog_files")
    output_dir = new_work_folder(spark, "scores")
    return run_single_market(
        spark, dataset.path("home_depletions"), catalog, output_dir
    ).scores


def per_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each main market over 24 candidates and 30 repeats, and publish all scores to one table."""
    dataset = Dataset(spark, data_dir)
    catalog = dataset.restore_files("catalog_files")
    output_dir = new_work_folder(spark, "scores")
    return run_per_market(spark, dataset.path("depletions"), catalog, output_dir).scores


def score_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-market job, then rerun it on the next period's sales to refresh its Spark catalog table."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "refresh")
    table_name = f"scores_{uuid.uuid4().hex}"
    catalog = dataset.restore_files("catalog_files")
    run_per_market(
        spark,
        dataset.path("depletions"),
        catalog,
        table_name,
        table_folder=f"{work_dir}/scores",
    )
    write_period_totals(dataset.lines(), Table(spark, f"{work_dir}/totals"))
    return run_per_market(spark, f"{work_dir}/totals", catalog, table_name).scores


def search_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a home market search, then return each candidate's scores for all store-product pairs."""
    work_dir = new_work_folder(spark, "search")
    run_search(
        Dataset(spark, data_dir).home_sales().ratings(),
        QUICK_SEARCH,
        work_dir,
        keep_store_vectors=True,
    )
    saved_search = SavedSearch(spark, work_dir)
    return saved_search.with_outcome(saved_search.scores())


def cross_validated_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the home market with the best candidate from three-fold cross-validation, refitted on all ratings."""
    ratings = Dataset(spark, data_dir).home_sales().ratings()
    result = cross_validate(
        ratings, QUICK_SEARCH.grid, new_work_folder(spark, "cross-validation")
    )
    best_param_cols = lit(result.best.alpha).alias("alpha"), lit(
        result.best.factors
    ).alias("factors")
    rmse_col = lit(result.best_error).cast("double").alias("cv_rmse")
    return result.scores().select(
        "store",
        "product",
        "rating",
        "fold",
        *best_param_cols,
        "cv_prediction",
        rmse_col,
        "prediction",
    )


def grid_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the RMSE of four candidates on one split of the home market and identify the best."""
    ratings = Dataset(spark, data_dir).home_sales().ratings()
    return run_search(
        ratings, QUICK_SEARCH, new_work_folder(spark, "search")
    ).report.drop("iterations")


def held_out_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four grid search candidates on held-out ratings only, which are unseen during training."""
    ratings = Dataset(spark, data_dir).home_sales().ratings()
    search = replace(QUICK_SEARCH, scope="held_out")
    return run_search(ratings, search, new_work_folder(spark, "search")).report.drop(
        "iterations", "zero_rmse"
    )


def repeated_search_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the default candidate's RMSE on each of 30 home market splits, saving every model."""
    ratings = Dataset(spark, data_dir).home_sales().ratings()
    result = run_search(
        ratings, Search(), new_work_folder(spark, "search"), keep_store_vectors=True
    )
    return result.errors.select(
        "repeat_no", "held_out", "zero_rmse", "rmse", "rmse_ave"
    )


def search_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enumerate the fits the per-market job must run, with their training and holdout sizes."""
    cells = (
        Dataset(spark, data_dir)
        .market_sales()
        .cells()
        .where(col("market").isin(*MAIN_MARKETS))
    )
    return work_list(cells, FULL_SEARCH, MARKET).drop("iterations")


def publish_best_saved_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the blended scores of the saved search's best candidate, with product descriptions."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "scores")
    return publish_best_fit(
        dataset.trial_fits(),
        dataset.home_sales().ratings(),
        dataset.catalog(),
        output_dir,
    ).scores


def factor_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a home market model, and return its store and product vectors."""
    ratings = Dataset(spark, data_dir).home_sales().ratings()
    params = Params()
    table = Table(spark, new_work_folder(spark, "model"))
    save_model(fit_model(ratings, params), params, table)
    return vectors_with_support(load_model(table), ratings)


def market_factor_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a separate model for every market, regardless of size."""
    ratings = Dataset(spark, data_dir).market_sales().ratings()
    return vectors_with_support(
        train_markets(ratings, MarketTable(spark, new_work_folder(spark, "models"))),
        ratings,
    )


def store_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each store's vector against the saved product vectors, without retraining."""
    dataset = Dataset(spark, data_dir)
    store_vectors = fold_in(
        dataset.market_sales().ratings(),
        dataset.models().products,
        SERVICE_PARAMS,
        MARKET,
    )
    return store_vectors.select(
        "market", "store", posexplode("features").alias("factor_no", "factor_value")
    )


def warm_start_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each market on current sales for ten ALS iterations, warm-starting from its saved product vectors."""
    dataset = Dataset(spark, data_dir)
    table = MarketTable(spark, new_work_folder(spark, "models"))
    model = refit(
        dataset.market_sales().ratings(),
        dataset.models().products,
        SERVICE_PARAMS,
        MARKET,
    )
    save_model(model, SERVICE_PARAMS, table)
    code_col = coalesce("store", "product").alias("code")
    return table.read().select(
        "market",
        "axis",
        code_col,
        posexplode("features").alias("factor_no", "factor_value"),
    )


def refit_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each market until its loss improves by 1% or less (max 30 iterations) and return the loss history."""
    dataset = Dataset(spark, data_dir)
    params = replace(SERVICE_PARAMS, iterations=30)
    ratings = dataset.market_sales().ratings()
    return train_until_converged(
        ratings, dataset.models().products, params, new_work_folder(spark, "refit")
    )
