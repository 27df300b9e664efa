"""Approximate nearest neighbour search with an LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree assigns every vector a 32-bit hash, one bit per random hyperplane, and is stored as a sorted array of those
hashes. A query starts at its longest matching prefix in each tree. The prefix is then shortened one bit at a time
across all trees, and exact distances are computed for the new candidates. The search stops once a vector as close as
the k-th best would have been found with the target probability (Aumüller, Christiani, Pagh and Vesterli, 2019), so
the recall guarantee holds on any data, and more clustered data is cheaper to search.

The forest is sharded evenly by row, regardless of the vector distribution, and every query block searches every shard.
A shallow first pass bounds each query's k-th distance across all shards, so the second pass can stop early in each.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from nextcase.functions.arrays import to_matrix
from nextcase.llm.batches import concat_ranges
from nextcase.llm.staging import stage_to_storage
from nextcase.operators.joins import lookup_join

_HASH_BITS = 32

# Candidates to evaluate per requested neighbour in the first pass over a shard.
_INITIAL_CANDIDATES = 4


@dataclass(frozen=True)
class ForestConfig:
    """LSH Forest settings.

    ``recall`` is the minimum probability of finding each true neighbour; 1 makes the search exhaustive. Each task
    holds a shard of about ``shard_vectors`` vectors and a block of about ``block_queries`` queries.
    """

    trees: int = 64
    recall: float = 0.95
    shard_vectors: int = 8_192
    block_queries: int = 4_096
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.recall <= 1
            or min(self.trees, self.shard_vectors, self.block_queries) < 1
        ):
            raise ValueError(
                f"The recall must be in (0, 1] and all sizes positive: {self}"
            )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` approximate nearest ``vectors`` (all, if fewer).

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. ``score`` is the Euclidean distance in
    double precision, with ties broken by the smaller ``vec_id``. A query never matches its own id.

    Rows are dropped if their id is null or their vector is null, empty, zero or has a null or non-finite component.
    Vectors of different dimensions aren't compared. Rows that share an id are deduplicated, keeping the nearest.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, queries = _stage_valid_vectors(vectors), _stage_valid_vectors(
        queries
    ).withColumnRenamed("vec_id", "query_id")
    shard_counts = vectors.groupBy("dimension").agg(
        ceil(count("*") / forest.shard_vectors).alias("shards")
    )
    block_counts = queries.groupBy("dimension").agg(
        ceil(count("*") / forest.block_queries).alias("blocks")
    )
    partition_counts = stage_to_storage(shard_counts.join(block_counts, "dimension"))

    def partition_and_replicate(
        df: DataFrame, id_col: str, partition_col: str, replica_col: str
    ) -> DataFrame:
        assigned = lookup_join(df, partition_counts, ["dimension"], "inner")
        assigned = assigned.withColumn(
            partition_col, pmod(xxhash64(id_col, "embedding"), col(f"{partition_col}s"))
        )
        return assigned.withColumn(
            replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
        )

    def search_all_shards(
        bounded_queries: DataFrame, candidate_limit: float
    ) -> DataFrame:
        # Alias one side to avoid ambiguous columns, since both derive from partition_counts.
        query_blocks = partition_and_replicate(
            bounded_queries, "query_id", "block", "shard"
        ).selectExpr(
            "dimension AS d",
            "shard AS s",
            "block AS b",
            "query_id",
            "embedding AS query",
            "radius",
        )
        shards = partition_and_replicate(vectors, "vec_id", "shard", "block").select(
            "dimension", "shard", "block", "vec_id", "embedding"
        )
        cogrouped = query_blocks.groupBy("d", "s", "b").cogroup(
            shards.groupBy("dimension", "shard", "block")
        )
        schema = "query_id long, vec_id long, score double"
        return cogrouped.applyInArrow(
            lambda block, shard: _search_shard(
                block, shard, forest, k, candidate_limit
            ),
            schema,
        )

    first_pass = stage_to_storage(
        _top_k_per_query(
            search_all_shards(
                queries.withColumn("radius", lit(math.inf)), _INITIAL_CANDIDATES * k
            ),
            k,
        )
    )
    radii = first_pass.where(col("rank") == k).select(
        "query_id", col("score").alias("radius")
    )
    second_pass = search_all_shards(
        queries.join(radii, "query_id", "left").fillna(math.inf, "radius"), math.inf
    )
    return _top_k_per_query(second_pass.unionByName(first_pass.drop("rank")), k)


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``approximate``, or 1 if ``exact`` is empty.

    Use ``ForestConfig(recall=1)`` to compute the exact neighbours.
    """
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        approximate.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    hits, total = joined.agg(count("hit"), count("*")).first()
    return hits / total if total else 1.0


class ShardIndex:
    """LSH Forest index for one shard. The trees' sorted hashes are concatenated, with the tree index in the high bits."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, forest: ForestConfig):
        self._ids = ids
        self._vectors = vectors
        self._forest = forest
        # Hyperplanes through the centroid split the vectors evenly, regardless of their offset from the origin.
        self._centre = vectors.mean(axis=0)
        norms = np.linalg.norm(vectors - self._centre, axis=1)
        self._norms = float(norms.min()), float(norms.max())
        self._planes = np.random.default_rng(forest.seed).normal(
            size=(forest.trees, vectors.shape[1], _HASH_BITS)
        )
        hashes = self.strings(vectors)
        order = np.argsort(hashes, axis=1)
        self._sorted = np.take_along_axis(hashes, order, axis=1).ravel()
        self._rows = order.ravel()

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hashes of ``vectors``, one row per tree."""
        centred = vectors - self._centre
        hashes = [
            np.packbits(centred @ planes > 0, axis=1).view(">u4")[:, 0]
            for planes in self._planes
        ]
        return (
            np.array(hashes, np.int64) | np.arange(len(hashes))[:, None] << _HASH_BITS
        )

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each prefix length, from the longest match down to 0, with the rows that first match at that length."""
        low = high = np.searchsorted(self._sorted, hashes)
        adjacent_hashes = self._sorted[
            np.clip([low - 1, low], 0, len(self._sorted) - 1)
        ]
        max_depth = _HASH_BITS - int((adjacent_hashes ^ hashes).min()).bit_length()
        seen = np.zeros(len(self._ids), bool)
        for depth in range(max_depth, -1, -1):
            suffix_bits = _HASH_BITS - depth
            range_start = hashes >> suffix_bits << suffix_bits
            new_low, new_high = np.searchsorted(
                self._sorted, [range_start, range_start + (1 << suffix_bits)]
            )
            matched_rows = self._rows[
                concat_ranges(
                    np.concatenate([new_low, high]),
                    np.concatenate([low - new_low, new_high - high]),
                )
            ]
            previously_seen = seen.copy()
            low = new_low
            high = new_high
            seen[matched_rows] = True
            yield depth, np.flatnonzero(seen != previously_seen)

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        hashes: np.ndarray,
        k: int,
        radius: float,
        candidate_limit: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the ``k`` nearest candidates within ``radius``.

        Stops early once at least ``candidate_limit`` candidates have been evaluated.
        """
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        num_evaluated = 0
        norm = float(np.linalg.norm(query - self._centre))
        for depth, rows in self.candidates(hashes):
            candidate_distances = np.sqrt(
                np.square(self._vectors[rows] - query).sum(axis=1)
            )
            is_match = (candidate_distances <= radius) & (self._ids[rows] != query_id)
            if is_match.any():
                ids = np.append(ids, self._ids[rows[is_match]])
                distances = np.append(distances, candidate_distances[is_match])
                order = np.lexsort((ids, distances))
                top_k = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
                ids, distances = ids[top_k], distances[top_k]
                radius = float(distances[-1]) if len(ids) == k else radius
            num_evaluated += len(rows)
            miss_probability = (
                1 - self._bit_agreement(norm, radius) ** depth
            ) ** self._forest.trees
            if (
                num_evaluated >= candidate_limit
                or miss_probability < 1 - self._forest.recall
            ):
                break
        return ids, distances

    def _bit_agreement(self, norm: float, radius: float) -> float:
        """Return the minimum per-bit collision probability between a query and any shard vector within ``radius``."""
        tangent_squared = norm * norm - radius * radius
        worst_case_norm = min(
            max(math.sqrt(max(tangent_squared, 0)), self._norms[0]), self._norms[1]
        )
        if not (norm * worst_case_norm > 0 and math.isfinite(tangent_squared)):
            return 0.0
        cosine = (tangent_squared + worst_case_norm * worst_case_norm) / (
            2 * norm * worst_case_norm
        )
        return 1 - math.acos(min(max(cosine, -1), 1)) / math.pi


def _stage_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return component.isNotNull() & (F.abs(component) < math.inf)

    is_valid = (
        col("vec_id").isNotNull()
        & forall("embedding", is_finite)
        & exists("embedding", lambda x: x != 0)
    )
    vectors = (
        df.where(is_valid).select(col("vec_id").cast("long"), "embedding").distinct()
    )
    return stage_to_storage(vectors.withColumn("dimension", size("embedding")))


def _search_shard(
    queries: pa.Table,
    shard: pa.Table,
    forest: ForestConfig,
    k: int,
    candidate_limit: float,
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(shard):
        shard = shard.sort_by("vec_id")
        index = ShardIndex(
            shard["vec_id"].to_numpy(), to_matrix(shard["embedding"]), forest
        )
        query_vectors = to_matrix(queries["query"])
        query_rows = zip(
            queries["query_id"].to_pylist(),
            query_vectors,
            index.strings(query_vectors).T,
            queries["radius"].to_pylist(),
        )
        for query_id, query, hashes, radius in query_rows:
            ids, distances = index.search(
                query_id, query, hashes, k, radius, candidate_limit
            )
            results.append((np.full(len(ids), query_id), ids, distances))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
