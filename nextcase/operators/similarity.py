"""Nearest-neighbor search for products and stores by cosine similarity.

Both are top-N self-joins that reuse tiled scoring, with queries on the ``store`` axis and
candidates on the ``product`` axis.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    percentile,
    size,
    sqrt,
    struct,
    xxhash64,
)

from nextcase.functions.arrays import (
    Columns,
    top_k_with_min_score,
    top_k_per_row,
    find_indices,
    to_matrix,
)
from nextcase.functions.columns import dot_product, is_zero_vector, scale_vector
from nextcase.operators.joins import (
    lookup_join,
    repartition_by_row_count,
    with_group_values,
)
from nextcase.operators.model import FactorModel
from nextcase.operators.offers import top_products
from nextcase.operators.ranking import top_per_group
from nextcase.operators.scoring import Tile, map_tiles, plan_tiling
from nextcase.session import cut_lineage, materialize_to_parquet

# Lower than any possible cosine similarity.
_NO_THRESHOLD = -2.0


def similar_products(
    products: DataFrame, n: int = 10, by: Sequence[str] = (), decimals: int | None = 9
) -> DataFrame:
    """Return each product's exact ``n`` nearest neighbors, excluding self-matches and zero vectors."""
    vectors = _with_scales(products, "product", by)
    return _exact_nearest_neighbors(
        vectors, vectors, n, by, decimals
    ).withColumnRenamed("code", "product")


def similar_stores(
    stores: DataFrame,
    n: int = 10,
    by: Sequence[str] = (),
    recall: float = 0.93,
    region_size: int = 128,
    sample_size: int = 200,
) -> DataFrame:
    """Return each store's approximate ``n`` nearest neighbors at the target ``recall``.

    Uses an inverted file (IVF) index: a group of ``N`` stores is partitioned into up to about ``sqrt(N)``
    regions averaging at least ``region_size`` stores, each centred on a random store. Each query probes only
    its nearest regions. The probe count is calibrated per group against exact results for about ``sample_size``
    stores. Queries with too few neighbors are retried with four times as many probes until complete.
    Similarities are exact cosines. Self-matches and zero vectors are excluded.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, got {recall}")
    keys = [*by, "code"]
    vectors = materialize_to_parquet(
        _with_scales(repartition_by_row_count(stores, [*by, "store"]), "store", by)
    )
    group_stats = vectors.groupBy(*by).agg(
        count("*").alias("_stores"),
        F.min(_deterministic_random("centre")).alias("_least_lot"),
    )
    vectors = with_group_values(vectors, group_stats, by)
    # Ties are broken by smallest code, so only the first n + 1 duplicates of a vector can appear in results.
    candidates = materialize_to_parquet(_limit_duplicate_vectors(vectors, n + 1, by))

    num_regions = least(sqrt("_stores"), col("_stores") / region_size)
    is_centre = _deterministic_random("centre") <= greatest(
        num_regions / col("_stores"), "_least_lot"
    )
    centres = cut_lineage(_limit_duplicate_vectors(vectors.where(is_centre), 1, by))
    members = materialize_to_parquet(
        _assign_nearest_region(
            _with_regions(candidates.withColumn("probes", lit(1)), centres, by)
        )
    )
    sample = cut_lineage(
        vectors.where(_deterministic_random("sample") * col("_stores") <= sample_size)
    )
    probe_counts = _estimate_num_probes(sample, members, centres, n, by, recall)
    pending_queries = with_group_values(vectors, probe_counts, by).fillna(1, ["probes"])
    results = []

    while not results or not pending_queries.isEmpty():
        neighbors = materialize_to_parquet(
            _nearest_in_regions(
                materialize_to_parquet(_with_regions(pending_queries, centres, by)),
                members,
                n,
                by,
            )
        )
        expected_last_ranks = pending_queries.withColumn(
            "rank", least(lit(n), col("_stores") - 1)
        ).where("probes < _stores")
        incomplete_queries = expected_last_ranks.join(
            neighbors, [*keys, "rank"], "left_anti"
        ).drop("rank")
        pending_queries = cut_lineage(
            incomplete_queries.withColumn("probes", 4 * col("probes"))
        )
        results.append(neighbors.join(pending_queries, keys, "left_anti"))
    return reduce(DataFrame.unionByName, results).withColumnRenamed("code", "store")


def _with_scales(vectors: DataFrame, axis: str, by: Sequence[str]) -> DataFrame:
    """Return nonzero vectors with their L2 normalization ``scale``, keeping their precision to reduce shuffle size."""
    # Exploding the one-element array keeps Spark from recomputing the scale for every element.
    scale = explode(array(1 / sqrt(dot_product("features", "features")))).alias("scale")
    return vectors.where(~is_zero_vector("features")).select(
        *by, col(axis).alias("code"), "features", scale
    )


def _unit_vector() -> Column:
    return scale_vector("features", col("scale"))


def _unit_matrix(vectors: pa.RecordBatch) -> np.ndarray:
    return to_matrix(vectors["features"]) * vectors["scale"].to_numpy()[:, None]


def _limit_duplicate_vectors(
    vectors: DataFrame, limit: int, by: Sequence[str]
) -> DataFrame:
    """Keep up to ``limit`` rows per group and unit vector, preferring the smallest codes."""
    normalized = vectors.withColumn("_unit", _unit_vector())
    return top_per_group(normalized, [*by, "_unit"], ["code"], limit).drop(
        "rank", "_unit"
    )


def _deterministic_random(salt: str) -> Column:
    """Hash each code with ``salt`` to a reproducible value between 0 and 1."""
    return xxhash64(lit(salt), "code") / 2.0**64 + 0.5


def _build_search_model(
    queries: DataFrame,
    candidates: DataFrame,
    by: Sequence[str],
    *extra_columns: Column | str,
) -> FactorModel:
    return FactorModel(
        queries.select(
            *by, col("code").alias("store"), "features", "scale", *extra_columns
        ),
        candidates.select(*by, col("code").alias("product"), "features", "scale"),
        tuple(by),
    )


def _exact_nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    n: int,
    by: Sequence[str],
    decimals: int | None = None,
) -> DataFrame:
    self_exclusion = array(struct(col("code").alias("product"))).alias("cells")
    normalized_inputs = (
        df.withColumn("features", _unit_vector()) for df in (queries, candidates)
    )
    neighbors = top_products(
        _build_search_model(*normalized_inputs, by, self_exclusion), None, n, decimals
    )
    return neighbors.withColumnsRenamed(
        {"store": "code", "product": "neighbor", "prediction": "similarity"}
    )


def _cosine_similarities(tile: Tile) -> Iterator[tuple[Tile, np.ndarray]]:
    candidate_matrix = _unit_matrix(tile.products)
    for chunk in tile.chunks():
        yield chunk, _unit_matrix(chunk.stores) @ candidate_matrix.T


def _with_regions(
    vectors: DataFrame, centres: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add a ``regions`` array with each vector's ``probes`` nearest regions, nearest first."""

    def find_nearest_regions(tile: Tile) -> Iterator[Columns]:
        for chunk, similarities in _cosine_similarities(tile):
            rows, columns, _ = top_k_per_row(
                similarities, chunk.stores["probes"].to_numpy()
            )
            offsets = np.searchsorted(rows, np.arange(len(similarities) + 1)).astype(
                np.int32
            )
            regions = pa.ListArray.from_arrays(
                offsets, chunk.products["product"].take(columns)
            )
            yield {
                **{name: chunk.stores[name] for name in ("store", "features", "scale")},
                "regions": regions,
            }

    search_model = _build_search_model(vectors, centres, by, "probes")
    schema = (
        "store {store}, features {features}, scale double, regions array<{product}>"
    )
    tiling = plan_tiling(search_model, whole_catalogue=True)
    return map_tiles(
        search_model, find_nearest_regions, schema, tiling=tiling
    ).withColumnRenamed("store", "code")


def _assign_nearest_region(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("region", get("regions", 0)).drop("regions")


def _nearest_in_regions(
    queries: DataFrame, members: DataFrame, n: int, by: Sequence[str]
) -> DataFrame:
    """Return each query's ``n`` nearest neighbors among the members of its ``regions``.

    The ``n``-th highest similarity in the nearest region is used as a threshold to prune the remaining
    regions, since members below it cannot reach the top ``n``.
    """
    keys = ["code", *by]
    initial_neighbors = materialize_to_parquet(
        _neighbors_above_threshold(
            _assign_nearest_region(queries).withColumn("floor", lit(_NO_THRESHOLD)),
            members,
            n,
            by,
        )
    )
    thresholds = (
        initial_neighbors.where(col("rank") == n)
        .groupBy(*keys)
        .agg(F.max("similarity").alias("floor"))
    )
    remaining_regions = explode(F.slice("regions", 2, size("regions")))
    queries_with_thresholds = materialize_to_parquet(
        queries.join(thresholds, keys, "left").fillna(_NO_THRESHOLD, ["floor"])
    )
    candidates = initial_neighbors.unionByName(
        _neighbors_above_threshold(
            queries_with_thresholds.withColumn("region", remaining_regions),
            members,
            n,
            by,
        )
    )
    return top_per_group(candidates, keys, [desc("similarity"), "neighbor"], n)


def _neighbors_above_threshold(
    queries: DataFrame, members: DataFrame, n: int, by: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` neighbors with similarity of at least ``floor``, per query and tile of its ``region``."""

    def find_neighbors(tile: Tile) -> Iterator[Columns]:
        for chunk, similarities in _cosine_similarities(tile):
            self_indices = find_indices(
                chunk.stores["store"], chunk.products["product"]
            )
            thresholds = chunk.stores["floor"]
            similarities[self_indices >= 0, self_indices[self_indices >= 0]] = -np.inf
            rows, columns, ranks = top_k_with_min_score(
                similarities, n, thresholds.to_numpy()
            )
            yield {
                **chunk.codes(rows, columns),
                "rank": ranks,
                "similarity": similarities[rows, columns] + 0.0,
            }

    schema = "store {store}, rank int, product {product}, similarity double"
    neighbors = map_tiles(
        _build_search_model(queries, members, [*by, "region"], "floor"),
        find_neighbors,
        schema,
    )
    return neighbors.drop("region").withColumnsRenamed(
        {"store": "code", "product": "neighbor"}
    )


def _estimate_num_probes(
    sample: DataFrame,
    members: DataFrame,
    centres: DataFrame,
    n: int,
    by: Sequence[str],
    recall: float,
) -> DataFrame:
    """Estimate how many regions each group must probe to reach ``recall`` on the sample's exact neighbors."""
    member_regions = members.select(*by, col("code").alias("neighbor"), "region")
    ground_truth = lookup_join(
        member_regions,
        cut_lineage(_exact_nearest_neighbors(sample, members, n, by).drop("rank")),
        [*by, "neighbor"],
        "inner",
    )
    with_probe_order = ground_truth.join(
        _with_regions(sample.withColumn("probes", col("_stores")), centres, by),
        [*by, "code"],
    )
    region_rank = array_position("regions", col("region"))
    return with_probe_order.groupBy(*by).agg(
        ceil(percentile(region_rank, recall)).alias("probes")
    )
