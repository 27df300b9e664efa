import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from nextcase.llm.hash_forest import (
    ForestConfig,
    ShardIndex,
    compute_recall,
    find_nearest_neighbours,
)
from tests.helpers import assert_same_rows, make_df, physical_plan, collect_sorted
from tests.llm import brute_force

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def make_embeddings_df(spark, rows):
    extra_columns = {
        name: lit("extra")
        for name in ("score", "rank", "dimension", "query_id", "shard")
    }
    return make_df(spark, "vec_id long, embedding array<float>", rows).withColumns(
        extra_columns
    )


def random_points(shape: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(count, 24))
    if shape == "clusters far from the origin":
        return 100 + 8 * rng.normal(size=(40, 24))[rng.integers(40, size=count)] + noise
    if shape == "a third are copies":
        noise[::3] = noise[0]
    return (
        noise * rng.lognormal(size=(count, 1)) if shape == "uneven lengths" else noise
    )


def exact_neighbor_rows(vectors: np.ndarray, query_stride: int):
    ground_truth = brute_force.nearest_neighbors(
        range(len(vectors)), vectors, range(0, len(vectors), query_stride), 10
    )
    return [
        (query_id, rank, *neighbour)
        for query_id, top_k in ground_truth.items()
        for rank, neighbour in enumerate(top_k, 1)
    ]


@pytest.mark.parametrize(
    "shape", ["clusters far from the origin", "a third are copies", "uneven lengths"]
)
def test_search_has_high_recall_across_shards_and_blocks(spark, shape):
    vectors = random_points(shape, 1500)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.where("vec_id % 20 = 0"),
        10,
        ForestConfig(shard_vectors=400, block_queries=30),
    )
    assert "Cartesian" not in physical_plan(
        result_df
    ) and "NestedLoop" not in physical_plan(result_df)
    rows = collect_sorted(result_df)
    assert len(rows) == 750
    assert (
        compute_recall(
            make_df(spark, RESULT_SCHEMA, rows),
            make_df(spark, RESULT_SCHEMA, exact_neighbor_rows(vectors, 20)),
        )
        >= 0.95
    )


def test_full_recall_is_exact_and_breaks_ties_by_lowest_id(spark):
    vectors = random_points("a third are copies", 200).round()
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.where("vec_id % 10 = 0"),
        forest=ForestConfig(recall=1, shard_vectors=64),
    )
    assert_same_rows(result_df, exact_neighbor_rows(vectors, 10), tolerance=1e-14)


def test_search_evaluates_few_candidates_on_clustered_vectors():
    vectors = random_points("clusters far from the origin", 4000)
    index = ShardIndex(np.arange(4000), vectors, ForestConfig())
    candidate_counts = []
    original_candidates = index.candidates
    index.candidates = lambda strings: (
        candidate_counts.append(len(step[1])) or step
        for step in original_candidates(strings)
    )
    ids, _ = index.search(
        0, vectors[0], index.strings(vectors[:1])[:, 0], 10, math.inf, math.inf
    )
    assert len(set(ids) & {row[2] for row in exact_neighbor_rows(vectors, 4000)}) >= 9
    assert sum(candidate_counts) < 200


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1.0, 3.0]),
        (1, [1.0, 3.0]),
        (2, [5.0, 0.0]),
        (2, [9.0, 0.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark,
        [
            *rows,
            (None, [1.0, 0.0]),
            (3, [1.0, 0.0, 0.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    expected = [
        (0, 1, 1, 3.0),
        (0, 2, 2, 4.0),
        (1, 1, 0, 3.0),
        (1, 2, 2, 5.0),
        (2, 1, 0, 4.0),
        (2, 2, 1, 5.0),
    ]
    assert (
        collect_sorted(find_nearest_neighbours(embeddings_df, embeddings_df))
        == expected
    )
