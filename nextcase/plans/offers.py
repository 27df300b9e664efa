"""Queries that score store-product pairs and select offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextcase.jobs.offer_table import OfferTable
from nextcase.jobs.publishing import publish_markets, publish_request_offers
from nextcase.jobs.store_reports import (
    export_reports,
    report_requested_stores,
    search_markets,
)
from nextcase.jobs.tuning import MAIN_MARKETS, QUICK_SEARCH
from nextcase.operators import similarity
from nextcase.operators.als import fit_model
from nextcase.operators.blending import blend_repeats
from nextcase.operators.catalog import filter_stocked, with_one_description
from nextcase.operators.deliveries import CELL_KEYS, STORE_KEYS, delivered_pairs
from nextcase.operators.explanations import recommend_with_explanations
from nextcase.operators.holdout import filter_positive_cells
from nextcase.operators.joins import KeyFilter
from nextcase.operators.offers import (
    find_cold_start_stores,
    compare_with_actual,
    count_buyers,
    popular_products,
    filter_purchases,
    compute_product_reach,
    top_products,
    top_stores,
)
from nextcase.operators.ratings import MARKET, PER_MARKET_MAPPING, sum_cells
from nextcase.operators.scoring import score_all
from nextcase.operators.shortlist import shortlisted_top_products
from nextcase.plans.training import SERVICE_PARAMS
from nextcase.session import new_work_folder, materialize_to_parquet
from nextcase.sources.dataset import Dataset
from nextcase.sources.object_store import ObjectStore
from nextcase.sources.published import open_published_table
from nextcase.sources.tables import Table
from nextcase.sources.warehouse import create_table


def new_product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on home market sales and write each store's top five new products to a table."""
    dataset = Dataset(spark, data_dir)
    ratings = dataset.home_sales().ratings()
    offers = with_one_description(
        top_products(fit_model(ratings), filter_purchases(ratings)),
        filter_stocked(dataset.catalog()),
    )
    columns = ["store", "rank", "product", "description", "prediction"]
    return create_table(offers.select(*columns), new_work_folder(spark, "offers"))


def score_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every store-product pair within each market using the saved models."""
    return score_all(Dataset(spark, data_dir).models())


def append_market_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish scores with descriptions for the first main market, append the rest, then refresh the first."""
    dataset = Dataset(spark, data_dir)
    target = open_published_table(
        spark, new_work_folder(spark, "scores"), PER_MARKET_MAPPING.market
    )
    models = dataset.models()
    catalog = dataset.catalog()
    initial_markets = MAIN_MARKETS[:1]
    publish_markets(models, catalog, initial_markets, target)
    publish_markets(models, catalog, MAIN_MARKETS, target)
    publish_markets(models, catalog, initial_markets, target, refresh=True)
    return target.read()


def top_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top five unpurchased products using the saved models."""
    dataset = Dataset(spark, data_dir)
    offers = top_products(
        dataset.models(), filter_purchases(dataset.market_sales().cells())
    )
    enriched_offers = with_one_description(offers, filter_stocked(dataset.catalog()))
    return enriched_offers.select(
        "market", "store", "rank", "product", "description", "prediction"
    )


def approx_top_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each store's top ten new products by scoring only its market's shortlist."""
    dataset = Dataset(spark, data_dir)

    def aggregate_purchases(sales: DataFrame) -> DataFrame:
        return filter_positive_cells(sum_cells(sales, MARKET))

    return shortlisted_top_products(
        dataset.models(),
        dataset.market_sales().rows(),
        n=10,
        purchases_in=aggregate_purchases,
    )


def store_request_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top new products per request, writing requests for unknown stores to a separate table."""
    dataset = Dataset(spark, data_dir)
    purchases = filter_purchases(dataset.market_sales().ratings())
    unknown_stores_table = Table(spark, new_work_folder(spark, "unknown-stores"))
    offers = publish_request_offers(
        dataset.requests(),
        dataset.models(),
        purchases,
        dataset.catalog(),
        unknown_stores_table,
    )
    return offers.select(
        "request_id", "rank", "market", "store", "product", "description", "prediction"
    )


def store_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted ratings of all products for each requested store, ranked by prediction."""
    dataset = Dataset(spark, data_dir)
    store_filter = KeyFilter(dataset.requests(), STORE_KEYS)
    report = compare_with_actual(
        dataset.models().for_stores(store_filter),
        store_filter.narrow(dataset.market_sales().ratings()),
    )
    enriched_report = with_one_description(report, filter_stocked(dataset.catalog()))
    return enriched_report.select(
        *CELL_KEYS, "description", "actual", "predict", "rank"
    )


def tuned_store_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a model per market and export actual and predicted ratings for each requested store."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "store-reports")
    ratings = dataset.market_sales().ratings()
    unknown_stores_table = Table(spark, f"{work_dir}/unknown-stores")
    searches = search_markets(ratings, QUICK_SEARCH, f"{work_dir}/searches")
    reports = report_requested_stores(
        searches, ratings, dataset.requests(), dataset.catalog(), unknown_stores_table
    )
    return export_reports(
        reports, ObjectStore(spark, f"{work_dir}/exports"), "store reports"
    )


def offer_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five offers per store, each with the three purchases that contribute most to its score."""
    dataset = Dataset(spark, data_dir)
    return recommend_with_explanations(
        dataset.market_sales().ratings(),
        dataset.models().products,
        SERVICE_PARAMS,
        MARKET,
    )


def blended_model_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend each saved search candidate's repeated fits and return its top five offers per store."""
    dataset = Dataset(spark, data_dir)
    return top_products(
        blend_repeats(dataset.trial_fits()).stored(),
        filter_purchases(dataset.home_sales().cells()),
    )


def top_stores_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each market and product, return the 20 highest-scoring stores that don't buy it yet."""
    dataset = Dataset(spark, data_dir)
    return top_stores(
        dataset.models(), filter_purchases(dataset.market_sales().cells()), n=20
    )


def offer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate offers by market and product to show potential demand, including products never offered."""
    dataset = Dataset(spark, data_dir)
    purchases = materialize_to_parquet(
        filter_purchases(dataset.market_sales().cells()).select(*CELL_KEYS, "rating")
    )
    return compute_product_reach(
        top_products(dataset.models(), purchases),
        dataset.models(),
        count_buyers(filter_positive_cells(purchases), MARKET),
    )


def offer_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish offers, then replace those whose product has since been delivered to the store."""
    dataset = Dataset(spark, data_dir)
    offer_table = OfferTable(spark, new_work_folder(spark, "offers"))
    purchases = materialize_to_parquet(
        filter_purchases(dataset.market_sales().cells()).select(*CELL_KEYS)
    )
    offer_table.publish(dataset.models(), purchases)
    offer_table.withdraw_delivered(
        dataset.models(), purchases, delivered_pairs(dataset.lines())
    )
    return offer_table.read()


def cold_start_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular unpurchased products for each store the saved models can't score."""
    dataset = Dataset(spark, data_dir)
    cells = dataset.market_sales().stored_cells()
    return popular_products(
        find_cold_start_stores(cells, dataset.models()),
        filter_positive_cells(cells),
        by=MARKET,
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ten nearest neighbors in its market's model, to suggest substitutes or explain offers."""
    dataset = Dataset(spark, data_dir)
    neighbors = similarity.similar_products(dataset.models().products, by=MARKET)
    return with_one_description(
        neighbors, filter_stocked(dataset.catalog()), code="neighbor"
    ).select(
        "market",
        "product",
        "rank",
        "neighbor",
        col("description").alias("neighbor_description"),
        "similarity",
    )


def approx_similar_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's ten approximate nearest neighbors in its market's model, without comparing all pairs."""
    return similarity.similar_stores(
        Dataset(spark, data_dir).models().stores, by=MARKET
    )
