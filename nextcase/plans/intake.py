"""Queries that load, validate, merge and export sales."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from nextcase.jobs.intake import (
    export_markets,
    load_extracts,
    merge_extracts,
    start_sales_table,
    validate_sales,
    write_period_totals,
)
from nextcase.jobs.tuning import MAIN_MARKETS
from nextcase.operators.deliveries import CELL_KEYS
from nextcase.session import new_work_folder
from nextcase.sources.dataset import Dataset
from nextcase.sources.extracts import audit_extracts
from nextcase.sources.object_store import ObjectStore
from nextcase.sources.tables import KeyedTable, Table


def sales_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distributor extracts into a typed table, quarantining malformed records."""
    object_store = ObjectStore(
        spark, Dataset(spark, data_dir).restore_files("extract_files")
    )
    work_dir = new_work_folder(spark, "extracts")
    return load_extracts(
        object_store,
        Table(spark, f"{work_dir}/records"),
        Table(spark, f"{work_dir}/quarantine"),
    )


def sales_extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's valid and invalid record counts, total cases, and whether it is a duplicate."""
    return audit_extracts(Dataset(spark, data_dir).table("extract_files"))


def sales_extract_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the distributors' latest restated totals into the sales table and return the merged cells."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "restated")
    sales = KeyedTable(spark, f"{work_dir}/sales", CELL_KEYS)
    start_sales_table(dataset.market_sales().cells(), sales)
    object_store = ObjectStore(spark, dataset.restore_files("extract_files"))
    merged = merge_extracts(
        object_store,
        sales,
        Table(spark, f"{work_dir}/quarantine"),
        uploads=dataset.table("extract_files"),
    )
    return merged.drop("uploaded_at")


def market_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each main market's sales under its own object key and read the exports back."""
    object_store = ObjectStore(spark, new_work_folder(spark, "exports"))
    sales = Dataset(spark, data_dir).market_sales().raw
    keys = export_markets(
        sales, MAIN_MARKETS, object_store, "exports/ninety day sales "
    )
    return reduce(
        DataFrame.unionByName, [object_store.read_export(key) for key in keys]
    )


def sales_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors in the raw sales table per market, quarantining rows with a null code."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "validation")
    validated = Table(spark, f"{work_dir}/checked")
    quarantine = Table(spark, f"{work_dir}/quarantine")
    return validate_sales(
        dataset.market_sales().raw, dataset.catalog(), validated, quarantine
    )


def ninety_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the last 90 days of the delivery feed and save the totals using the sales table's layout."""
    return write_period_totals(
        Dataset(spark, data_dir).lines(), Table(spark, new_work_folder(spark, "totals"))
    )
