"""Queries on the product catalog."""

from pyspark.sql import DataFrame, SparkSession

from nextcase.jobs.intake import load_catalog, refresh_descriptions
from nextcase.operators.catalog import (
    description_coverage,
    descriptions,
    distinct_codes,
    filter_stocked,
    with_all_descriptions,
)
from nextcase.session import new_work_folder
from nextcase.sources.dataset import Dataset
from nextcase.sources.object_store import ObjectStore
from nextcase.sources.tables import Table


def catalog_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stocked products from the Latin-1 catalog files into a table, quarantining malformed records."""
    object_store = ObjectStore(
        spark, Dataset(spark, data_dir).restore_files("catalog_files")
    )
    work_dir = new_work_folder(spark, "catalog")
    return load_catalog(
        object_store,
        Table(spark, f"{work_dir}/stocked"),
        Table(spark, f"{work_dir}/quarantine"),
    )


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the catalog files into the warehouse catalog and report added, removed and retained descriptions."""
    dataset = Dataset(spark, data_dir)
    descriptions_table = Table(spark, new_work_folder(spark, "descriptions"))
    descriptions_table.write(descriptions(filter_stocked(dataset.catalog())))
    return refresh_descriptions(
        ObjectStore(spark, dataset.restore_files("catalog_files")), descriptions_table
    )


def stocked_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product and package codes of stocked products."""
    return distinct_codes(filter_stocked(Dataset(spark, data_dir).catalog()))


def described_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join home market sales to the descriptions of stocked products, keeping every sales row."""
    dataset = Dataset(spark, data_dir)
    sales = dataset.home_sales().rows().select("store", "product", "quantity")
    return with_all_descriptions(sales, filter_stocked(dataset.catalog()))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sold products would be published without a description or more than once."""
    dataset = Dataset(spark, data_dir)
    return description_coverage(dataset.market_sales().rows(), dataset.catalog())
