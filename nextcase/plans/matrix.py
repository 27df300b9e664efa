"""Queries that build and profile the store-by-product rating matrix."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from nextcase.operators.matrix import (
    RatingMatrix,
    codes_by_axis,
    estimate_cardinality,
    build_key_dictionary,
    with_store_index,
    profile_matrix,
    rating_matrix,
    find_duplicate_pairs,
)
from nextcase.operators.ranking import number_rows
from nextcase.operators.ratings import MARKET
from nextcase.operators.sheet import from_sheet, write_sheet
from nextcase.session import new_work_folder
from nextcase.sources.dataset import Dataset
from nextcase.sources.warehouse import create_table


def key_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row index of every store and the column index of every product in its market's matrix."""
    codes = codes_by_axis(Dataset(spark, data_dir).market_sales().rows(), MARKET)
    return number_rows(codes, ["code"], "idx", ["market", "axis"])


def sparse_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the home market's non-zero ratings in coordinate (COO) format, with both key dictionaries."""
    matrix = rating_matrix(
        Dataset(spark, data_dir).home_sales().ratings(), repeated="absent"
    )
    work_dir = new_work_folder(spark, "matrix")
    saved = RatingMatrix(
        create_table(matrix.entries, f"{work_dir}/entries"),
        create_table(matrix.stores, f"{work_dir}/stores"),
        create_table(matrix.products, f"{work_dir}/products"),
    )
    return saved.with_shape()


def decoded_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each market's matrix of net cases, summing duplicate pairs, and map its indices back to codes."""
    matrix = rating_matrix(
        Dataset(spark, data_dir).market_sales().rows(), MARKET, repeated="sum"
    )
    return matrix.decode(matrix.entries).select(
        "market", "store_idx", "product_idx", "store", "product", "rating"
    )


def rating_sheet_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the home market's ratings in wide format with missing values filled, then unpivot them back to rows."""
    ratings = Dataset(spark, data_dir).home_sales().ratings()
    sheet_parts = write_sheet(
        ratings, new_work_folder(spark, "sheet"), check_pairs=False
    )
    return reduce(DataFrame.union, map(from_sheet, sheet_parts))


def confidence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's ratings scaled by an alpha of 100, as a product-by-store matrix."""
    ratings = Dataset(spark, data_dir).market_sales().ratings()
    return rating_matrix(ratings, MARKET, repeated="absent").confidence(alpha=100)


def store_index_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the matrix row index of every requested store, flagging unknown stores instead of failing."""
    dataset = Dataset(spark, data_dir)
    stores = build_key_dictionary(dataset.market_sales().rows(), "store", MARKET)
    return with_store_index(dataset.requests().drop("top_n"), stores, MARKET)


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each market's matrix shape, density and empty rows and columns, for review before costly tuning."""
    return profile_matrix(Dataset(spark, data_dir).market_sales().cells(), MARKET)


def approx_matrix_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stores, products and pairs, per market and overall."""
    return estimate_cardinality(Dataset(spark, data_dir).market_sales().rows(), MARKET)


def repeated_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate store-product pairs that would make a strict `rating_matrix` reject their market."""
    return find_duplicate_pairs(Dataset(spark, data_dir).market_sales().rows(), MARKET)
