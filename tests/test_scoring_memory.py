"""Tests for the memory usage of scoring tasks."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_repeat, col, lit

from nextcase.functions.arrays import to_vectors
from nextcase.operators.evaluation import _count_tile_competitors, percentile_ranks
from nextcase.operators.model import FactorModel
from nextcase.operators.scoring import Tile, _iter_tiles, map_tiles
from tests.helpers import (
    make_cells_df,
    make_code,
    make_model,
    measure_peak_memory,
    random_ratings,
    override_settings,
    collect_sorted,
)


def test_full_tile_pairs_bounded_store_batches_with_all_products(spark):
    def make_factors_df(axis, num_rows):
        return spark.range(num_rows).select(
            col("id").alias(axis), array_repeat(lit(1.0), 256).alias("features")
        )

    def emit_tile_shape(tile):
        yield {
            "stores": np.array([len(tile.stores)]),
            "products": np.array([len(tile.products)]),
        }

    model = FactorModel(
        make_factors_df("store", 16_000), make_factors_df("product", 2_500)
    )
    store_counts, product_counts = zip(
        *collect_sorted(map_tiles(model, emit_tile_shape, "stores long, products long"))
    )
    assert sum(store_counts) == 16_000 and set(product_counts) == {2_500}
    assert max(store_counts) * 256 * 8 <= 2**21


def test_iter_tiles_reads_lazily_and_rejects_products_after_stores():
    schema = pa.schema({"store": pa.int64(), "product": pa.int64()})
    batch_columns = [
        ([None], [8]),
        ([None, 2, 1], [7, None, None]),
        ([3], [None]),
        ([None], [9]),
    ]
    tiles = _iter_tiles(
        pa.record_batch(list(columns), schema=schema) for columns in batch_columns
    )
    for expected_stores in ([1, 2], [3]):
        tile = next(tiles)
        assert (
            tile.stores["store"].to_pylist(),
            tile.products["product"].to_pylist(),
        ) == (expected_stores, [7, 8])
    with pytest.raises(RuntimeError, match="before its stores"):
        next(tiles)


def test_percentile_ranks_are_exact_when_tile_spans_arrow_batches(spark):
    rng = np.random.default_rng(0)
    store_factors = rng.integers(3, size=(30, 2)) * 1.0
    product_factors = rng.integers(3, size=(9, 2)) * 1.0
    cells = make_cells_df(spark, random_ratings(30, 9)).withColumn("wanted", lit(True))
    expected = {
        (make_code(store), make_code(product)): (
            score,
            ((row_scores > score).sum() + ((row_scores == score).sum() - 1) / 2) / 9,
        )
        for store, row_scores in enumerate(store_factors @ product_factors.T)
        for product, score in enumerate(row_scores)
    }
    with override_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        result = collect_sorted(
            percentile_ranks(make_model(spark, store_factors, product_factors), cells)
        )
    assert result == [
        (*pair, *expected[pair]) for pair in collect_sorted(cells, "store", "product")
    ]


def test_ranking_keeps_one_score_chunk_in_memory_at_a_time():
    cells = [[{"product": 0, "wanted": True}]] * 3_000
    stores = pa.record_batch(
        {
            "store": range(3_000),
            "features": to_vectors(np.ones((3_000, 2))),
            "cells": cells,
        }
    )
    tile = Tile(
        stores,
        pa.record_batch(
            {"product": range(1_000), "features": to_vectors(np.ones((1_000, 2)))}
        ),
    )
    counts, peak_bytes = measure_peak_memory(
        lambda: list(_count_tile_competitors(tile))
    )
    assert len(counts) > 1 and peak_bytes < 1.5 * next(tile.chunks()).scores().nbytes
    assert (
        np.concatenate([chunk_counts["equal"] for chunk_counts in counts]).tolist()
        == [1_000] * 3_000
    )
