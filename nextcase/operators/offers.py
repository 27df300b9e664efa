"""Generate offers from model scores: the top new products per store and the top prospects per product.

Scores are rounded to ``decimals`` places before ranking; ``None`` disables rounding. Ties are
broken by code. ``purchases`` holds the distinct store-product pairs to exclude from offers.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from nextcase.functions.arrays import Columns, top_k_per_row
from nextcase.functions.columns import any_null, is_zero_vector, rounded
from nextcase.operators.catalog import with_one_description
from nextcase.operators.joins import KeyFilter, fits_broadcast, lookup_join
from nextcase.operators.matrix import UnknownStoreError
from nextcase.operators.model import FactorModel
from nextcase.operators.ranking import top_per_group
from nextcase.operators.scoring import Tile, map_tiles, plan_tiling
from nextcase.operators.tiling import Tiling
from nextcase.session import cut_lineage

OFFER_SCHEMA = "store {store}, rank int, product {product}, prediction double"


def filter_purchases(
    cells: DataFrame, value_col: str = "rating", decimals: int | None = 2
) -> DataFrame:
    """Keep the cells whose ``value_col`` doesn't round to 0. Net returns also count as purchases."""
    return cells.where(rounded(col(value_col), decimals) != 0)


def top_products(
    model: FactorModel,
    purchases: DataFrame | None,
    n: int | str = 5,
    decimals: int | None = 2,
    tiling: Tiling | None = None,
) -> DataFrame:
    """Return each store's top ``n`` products, excluding ``purchases``, with ``rank`` and ``prediction``.

    ``n`` is a number, or the name of a column in ``model.stores`` that holds a per-store limit.
    Pass the ``tiling`` of a larger model to avoid computing this model's size.
    """
    n_is_column = isinstance(n, str)

    def rank_products(tile: Tile) -> Iterator[Columns]:
        for chunk in tile.chunks():
            yield _top_products_in_tile(chunk, n, decimals)

    tiling = tiling or plan_tiling(model)
    schema = f"{OFFER_SCHEMA}, {n} {{{n}}}" if n_is_column else OFFER_SCHEMA
    offers = _merge_tile_offers(
        map_tiles(
            model, rank_products, schema, _select_cell_keys(model, purchases), tiling
        ),
        tiling,
        n,
    )
    return offers.drop(n) if n_is_column else offers


def _top_products_in_tile(tile: Tile, n: int | str, decimals: int | None) -> Columns:
    """Return each store's top ``n`` offers within one tile, as `OFFER_SCHEMA` columns."""
    scores = tile.open_scores(decimals)
    n_is_column = isinstance(n, str)
    rows, columns, ranks = top_k_per_row(
        scores, tile.stores[n].to_numpy() if n_is_column else n
    )
    offers = {
        **tile.codes(rows, columns),
        "rank": ranks,
        "prediction": scores[rows, columns] + 0.0,
    }
    return {**offers, n: tile.stores[n].take(rows)} if n_is_column else offers


def _merge_tile_offers(offers: DataFrame, tiling: Tiling, n: int | str) -> DataFrame:
    """Keep each store's top ``n`` offers across tiles. A no-op if every tile spans all products."""
    if tiling.most_blocks["product"] == 1:
        return offers
    limit = col(n) if isinstance(n, str) else n
    return top_per_group(
        offers, [*tiling.by, "store"], [desc("prediction"), "product"], limit
    )


def _select_cell_keys(model: FactorModel, cells: DataFrame | None) -> DataFrame | None:
    """Select only the key columns of ``cells``."""
    return (
        None
        if cells is None
        else cells.select(*model.shared_keys(cells), "store", "product")
    )


def top_stores(
    model: FactorModel, purchases: DataFrame, n: int = 20, decimals: int | None = 2
) -> DataFrame:
    """Return each product's top ``n`` stores, excluding ``purchases``, and its total number of ``prospects``."""

    def rank_stores(tile: Tile) -> Iterator[Columns]:
        for chunk in tile.chunks():
            scores = chunk.open_scores(decimals).T
            columns, rows, ranks = top_k_per_row(scores, n)
            # Emit a chunk's count only on each product's rank-1 row, so that summing doesn't double-count.
            prospects = np.count_nonzero(scores > -np.inf, axis=1)[columns] * (
                ranks == 1
            )
            yield {
                **chunk.codes(rows, columns),
                "prediction": scores[columns, rows] + 0.0,
                "prospects": prospects,
            }

    schema = "product {product}, store {store}, prediction double, prospects long"
    candidates = cut_lineage(
        map_tiles(model, rank_stores, schema, _select_cell_keys(model, purchases))
    )
    keys = [*model.by, "product"]
    ranked = top_per_group(
        candidates.drop("prospects"), keys, [desc("prediction"), "store"], n
    )
    prospects = candidates.groupBy(*keys).agg(F.sum("prospects").alias("prospects"))
    return ranked.join(prospects, keys).select(
        *keys, "rank", "store", "prediction", "prospects"
    )


def compare_with_actual(
    model: FactorModel,
    ratings: DataFrame,
    decimals: int | None = 2,
    offers: str | None = None,
) -> DataFrame:
    """Return every store-product pair with its ``actual`` rating (0 if missing), ``predict`` and ``rank``.

    ``offers`` optionally names a column in ``model.stores`` that holds a per-store limit. Each store's
    top products with an actual rating of 0 are then flagged as ``offered``, up to that limit.
    """

    def compare_tile(tile: Tile) -> Iterator[Columns]:
        for chunk in tile.chunks():
            scores = chunk.scores(decimals)
            actual = chunk.cell_matrix("rating")
            rows, columns, ranks = top_k_per_row(scores, len(chunk.products))
            values = {
                "actual": actual[rows, columns],
                "predict": scores[rows, columns] + 0.0,
                "rank": ranks,
            }
            if offers:
                is_new = values["actual"] == 0
                limits = chunk.stores[offers].fill_null(0).to_numpy()[rows]
                prior_new_count = np.cumsum(is_new) - is_new
                prior_new_count -= prior_new_count[np.arange(len(rows)) - ranks + 1]
                values |= {
                    "offered": is_new & (prior_new_count < limits),
                    offers: limits,
                }
            yield {**chunk.codes(rows, columns), **values}

    actual = coalesce(rounded(col("rating"), decimals), lit(0.0)).alias("rating")
    cells = ratings.select(*model.shared_keys(ratings), "store", "product", actual)
    tiling = plan_tiling(model)
    schema = "store {store}, product {product}, actual double, predict double, rank int"
    schema += f", offered boolean, {offers} {{{offers}}}" if offers else ""
    report = map_tiles(model, compare_tile, schema, cells, tiling)
    if tiling.most_blocks["product"] > 1:
        rank_window = Window.partitionBy(*model.by, "store").orderBy(
            desc("predict"), "product"
        )
        cross_tile_columns = {"rank": row_number().over(rank_window)}
        is_new = col("actual") == 0
        if offers:
            cross_tile_columns["offered"] = is_new & (
                count_if(is_new).over(rank_window) <= col(offers)
            )
        report = report.withColumns(cross_tile_columns)
    return report.drop(offers) if offers else report


@dataclass(frozen=True)
class StoreReport:
    """One store's top new products as three parallel lists, plus actual vs. predicted ratings for all products."""

    scores: list[float]
    products: list[str]
    descriptions: list[str | None]
    comparison: DataFrame


def store_report(
    model: FactorModel, ratings: DataFrame, catalog: DataFrame, store: str | int, n: int
) -> StoreReport:
    """Build the report for one store of a single-market model. Raise `UnknownStoreError` if it has no scores."""
    is_store = col("store") == store
    comparison = compare_with_actual(
        replace(model, stores=model.stores.where(is_store)), ratings.where(is_store)
    )
    ranked = cut_lineage(with_one_description(comparison, catalog)).orderBy("rank")
    if ranked.isEmpty():
        raise UnknownStoreError(f"The model has no scores for store {store!r}")
    top_offers = ranked.where(col("actual") == 0).take(max(n, 0))
    offer_lists = (
        [offer[name] for offer in top_offers]
        for name in ("predict", "product", "description")
    )
    return StoreReport(
        *offer_lists, ranked.select("product", "description", "actual", "predict")
    )


def recommend_for_requests(
    requests: DataFrame,
    model: FactorModel,
    purchases: DataFrame,
    catalog: DataFrame,
    decimals: int | None = 2,
) -> DataFrame:
    """Add to each request a ``known`` flag for its store and its ``top_n`` ``offers`` in rank order.

    An offer is a struct of rank, product, description and prediction. Only requested stores are
    scored, and each is scored once regardless of how many requests it appears in.
    """
    keys = [*model.by, "store"]
    requested = cut_lineage(
        requests.where(~any_null(keys))
        .groupBy(*keys)
        .agg(F.max("top_n").alias("top_n"))
        .fillna(0)
    )
    can_broadcast = fits_broadcast(requested)
    stores = cut_lineage(
        lookup_join(model.stores, requested, keys, "inner", small=can_broadcast)
    )
    purchases = lookup_join(
        purchases, requested, keys, "left_semi", small=can_broadcast
    )
    offers = top_products(replace(model, stores=stores), purchases, "top_n", decimals)
    offer = struct("rank", "product", "description", "prediction")
    offers_by_store = (
        stores.select(*keys)
        .join(with_one_description(offers, catalog), keys, "left")
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(when(col("rank").isNotNull(), offer))).alias(
                "_offers"
            )
        )
    )
    top_offers = F.slice("_offers", 1, greatest("top_n", lit(0)))
    return lookup_join(requests, cut_lineage(offers_by_store), keys).select(
        *requests.columns,
        col("_offers").isNotNull().alias("known"),
        coalesce(top_offers, array()).alias("offers"),
    )


def to_parallel_lists(responses: DataFrame) -> DataFrame:
    """Replace ``offers`` with three parallel arrays: ``scores``, ``products`` and ``descriptions``."""
    fields = {
        "scores": "prediction",
        "products": "product",
        "descriptions": "description",
    }
    return responses.withColumns(
        {name: col("offers")[field] for name, field in fields.items()}
    ).drop("offers")


def count_buyers(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the stores that buy each product."""
    return purchases.groupBy(*by, "product").agg(count("*").alias("buyers"))


def find_cold_start_stores(cells: DataFrame, model: FactorModel) -> KeyFilter:
    """Return a filter for the stores in ``cells`` whose vector is missing or all zeros."""
    keys = [*model.by, "store"]
    known_stores = model.stores.where(~is_zero_vector("features"))
    return KeyFilter(
        cells.select(*keys).distinct().join(known_stores, keys, "left_anti"), keys
    )


def popular_products(
    stores: KeyFilter, purchases: DataFrame, n: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """For each of ``stores``, return the ``n`` products with the most ``buyers``, excluding its own purchases."""
    # Express popularity as a single-factor model: 1 for every store, and the buyer count for each product.
    products = count_buyers(purchases, by).select(
        *by, "product", array(col("buyers") * 1.0).alias("features")
    )
    popularity = FactorModel(
        stores.keys.withColumn("features", array(lit(1.0))),
        cut_lineage(products),
        tuple(by),
    )
    offers = top_products(popularity, stores.narrow(purchases), n, decimals=None)
    return offers.withColumn("buyers", col("prediction").cast("long")).drop(
        "prediction"
    )


def compute_product_reach(
    offers: DataFrame, model: FactorModel, buyer_counts: DataFrame
) -> DataFrame:
    """For each product in the model, return its current ``buyers``, offer counts and mean prediction."""
    keys = [*model.by, "product"]
    offer_stats = offers.groupBy(*keys).agg(
        count("*").alias("offered"),
        count_if(col("rank") == 1).alias("offered_first"),
        avg("prediction").alias("mean_prediction"),
    )
    products = (
        model.products.select(*keys)
        .join(buyer_counts, keys, "left")
        .join(offer_stats, keys, "left")
    )
    return products.fillna(0, ["buyers", "offered", "offered_first"])


def compute_offer_uptake(
    offers: DataFrame, delivered_pairs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Per group and rank, compute the count and share of offers in ``delivered_pairs``, which must be distinct."""
    delivered_count = count("_taken")
    return (
        offers.join(
            delivered_pairs.withColumn("_taken", lit(True)),
            [*by, "store", "product"],
            "left",
        )
        .groupBy(*by, "rank")
        .agg(
            count("*").alias("offers"),
            delivered_count.alias("taken"),
            (delivered_count / count("*")).alias("uptake"),
        )
    )
