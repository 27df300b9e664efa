"""Approximate top-N offers using a candidate shortlist to reduce scoring and shuffling.

Most offers in a market come from a small part of its catalogue. The shortlist is built once per market by scoring a
sample of stores against all products. All stores are then scored against the shortlist, and only purchases of
shortlisted products are aggregated and shuffled. Results are independent of partitioning.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from nextcase.functions.columns import is_zero_vector
from nextcase.operators.joins import KeyFilter
from nextcase.operators.model import FactorModel
from nextcase.operators.offers import top_products
from nextcase.operators.ranking import top_per_group
from nextcase.operators.scoring import plan_tiling
from nextcase.session import materialize_to_parquet


def shortlisted_top_products(
    model: FactorModel,
    sales: DataFrame,
    n: int = 10,
    recall: float = 0.96,
    sample_size: int = 512,
    purchases_in: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """Approximate `top_products` at the target ``recall``, without rounding scores.

    Predictions are exact scores. Stores with fewer than ``n`` unpurchased shortlist products fall back to exact search,
    so offer counts match the exact result. ``sales`` is scanned three times, each time filtered by store or product
    before ``purchases_in`` aggregates it into the distinct pairs to exclude from offers.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, got {recall}")
    store_keys = [*model.by, "store"]
    tiling = plan_tiling(model)

    def compute_exact_offers(store_filter: KeyFilter) -> DataFrame:
        return top_products(
            model.for_stores(store_filter),
            purchases_in(store_filter.narrow(sales)),
            n,
            None,
            tiling,
        )

    nonzero_stores = model.stores.where(~is_zero_vector("features")).select(*store_keys)
    sample = top_per_group(
        nonzero_stores, model.by, [xxhash64("store"), "store"], sample_size
    )
    shortlist = _build_shortlist(
        model, compute_exact_offers(KeyFilter(sample, store_keys)), recall
    )
    shortlist_model = replace(model, products=shortlist.narrow(model.products))
    offers = materialize_to_parquet(
        top_products(
            shortlist_model, purchases_in(shortlist.narrow(sales)), n, None, tiling
        )
    )

    fallback_stores = KeyFilter(
        model.stores.join(offers.where(col("rank") == n), store_keys, "left_anti"),
        store_keys,
    )
    return fallback_stores.exclude(offers).unionByName(
        compute_exact_offers(fallback_stores)
    )


def _build_shortlist(
    model: FactorModel, sample_offers: DataFrame, recall: float
) -> KeyFilter:
    """Build a filter for products that appear at least ``t`` times in ``sample_offers``.

    The share of sample offers for products with a count of at most ``t`` estimates the miss rate for other stores
    (Good, 1953), so ``t`` is the highest threshold that meets ``recall``. If preferences are too diverse, ``t`` is 0
    and every product is included.
    """
    product_keys = [*model.by, "product"]
    market_window = Window.partitionBy(*model.by)
    occurrences = sample_offers.select(*product_keys, lit(1).alias("offers")).union(
        model.products.select(*product_keys, lit(0))
    )
    below_target_recall = F.sum("offers").over(market_window.orderBy("offers")) > (
        1 - recall
    ) * F.sum("offers").over(market_window)
    offer_counts = (
        occurrences.groupBy(*product_keys)
        .agg(F.sum("offers").alias("offers"))
        .withColumn("_too_high", when(below_target_recall, col("offers")))
        .withColumn(
            "_least", coalesce(F.min("_too_high").over(market_window) - 1, lit(0))
        )
    )
    return KeyFilter(offer_counts.where(col("offers") >= col("_least")), product_keys)
