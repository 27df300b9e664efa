"""Queries that replay an archived feed through a streaming job and return its output table.

The feed is replayed in batches. The stream starts for each batch and stops once it has processed all
available data, so every batch after the first resumes from a checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nextcase.operators.catalog import filter_stocked
from nextcase.operators.deliveries import CELL_KEYS
from nextcase.operators.holdout import filter_positive_cells
from nextcase.operators.offers import filter_purchases
from nextcase.plans.training import SERVICE_PARAMS
from nextcase.session import new_work_folder, materialize_to_parquet
from nextcase.sources.dataset import SCHEMAS, Dataset, as_lines, with_short_names
from nextcase.sources.extracts import stream_extracts
from nextcase.sources.object_store import ObjectStore
from nextcase.streaming.deliveries import NewPlacements, RollingTotals, StoreRatings
from nextcase.streaming.extracts import ExtractIngest
from nextcase.streaming.feeds import FeedJob, split_by_arrival_time, read_feed
from nextcase.streaming.learning import ModelUpdates
from nextcase.streaming.requests import RequestResponder


def stream_rolling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each cell's line count and quantity over 90-day windows that slide every 30 days."""
    job = RollingTotals(spark, new_work_folder(spark, "rolling-totals"))
    _replay_deliveries(Dataset(spark, data_dir), job)
    return job.totals.read()


def stream_store_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each cell's binary, log and store-share ratings as deliveries arrive."""
    job = StoreRatings(spark, new_work_folder(spark, "store-ratings"))
    _replay_deliveries(Dataset(spark, data_dir), job)
    return job.ratings.read()


def stream_new_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each store's first purchase of a product and attach the saved model's score."""
    dataset = Dataset(spark, data_dir)
    purchases = materialize_to_parquet(
        filter_positive_cells(dataset.market_sales().cells()).select(*CELL_KEYS)
    )
    job = NewPlacements(
        spark, new_work_folder(spark, "placements"), purchases, dataset.models()
    )
    _replay_deliveries(dataset, job)
    return job.placements.read()


def stream_model_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the saved models from deliveries and return each store's top five offers."""
    dataset = Dataset(spark, data_dir)
    job = ModelUpdates(spark, new_work_folder(spark, "model-updates"), SERVICE_PARAMS)
    job.begin(dataset.market_sales().cells(), dataset.models())
    _replay_deliveries(dataset, job)
    return job.offers.read()


def stream_request_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per request, with parallel arrays of scores, product codes and descriptions."""
    dataset = Dataset(spark, data_dir)
    purchases = materialize_to_parquet(
        filter_purchases(dataset.market_sales().cells()).select(*CELL_KEYS)
    )
    job = RequestResponder(
        spark,
        new_work_folder(spark, "answers"),
        dataset.models(),
        purchases,
        filter_stocked(dataset.catalog()),
    )
    _replay_table(dataset, "store_requests", "requested_at", with_short_names, job)
    return job.answers.read()


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest distributor files as they arrive and return each cell's latest restated total."""
    archive = Dataset(spark, data_dir).table("extract_files")
    job = ExtractIngest(spark, new_work_folder(spark, "restated"), uploads=archive)
    landing_zone = ObjectStore(spark, f"{job.folder}/inbox")
    for batch in split_by_arrival_time(archive, "uploaded_at"):
        landing_zone.restore(batch)
        job.catch_up(stream_extracts(landing_zone))
    return job.totals.read().drop("uploaded_at")


def _replay_deliveries(data: Dataset, job: FeedJob) -> None:
    _replay_table(data, "depletion_lines", "reported_at", as_lines, job)


def _replay_table(
    data: Dataset,
    table_name: str,
    arrival_col: str,
    rename_columns: Callable[[DataFrame], DataFrame],
    job: FeedJob,
) -> None:
    landing_dir = f"{job.folder}/inbox"
    parallelism = data.spark.sparkContext.defaultParallelism
    for batch in split_by_arrival_time(data.table(table_name), arrival_col):
        batch.write.mode("append").parquet(landing_dir)
        job.catch_up(
            rename_columns(read_feed(data.spark, landing_dir, SCHEMAS[table_name])),
            state_partitions=parallelism,
        )
