"""Tests for rating tile packing and memory usage that run without Spark."""

import numpy as np
import pyarrow as pa
import pytest

from nextcase.functions.arrays import (
    from_blob,
    build_keyed_batch,
    iter_single_row_batches,
)
from nextcase.operators.parameters import Fit, Params
from nextcase.operators.rating_tile import RatingTile, compact_cells, pack_tiles
from tests.helpers import least_squares_rows, measure_peak_memory, random_ratings


def packed_strips(ratings: np.ndarray, num_strips: int) -> pa.RecordBatch:
    products = pa.table(
        {
            "product_block": np.zeros(ratings.shape[1], dtype=int),
            "product": range(ratings.shape[1]),
        }
    )
    rows, columns = ratings.nonzero()
    held_out_in = pa.repeat(pa.scalar([], pa.list_(pa.int32())), len(rows))
    cells = pa.table(
        {
            "store": rows,
            "product": columns,
            "rating": ratings[rows, columns],
            "held_out_in": held_out_in,
        }
    )
    strips = (
        pack_tiles(cells.filter(rows % num_strips == strip_id), products)
        for strip_id in range(num_strips)
    )
    return pa.concat_batches(
        [
            build_keyed_batch({"store_block": 0, "strip": i}, strip)
            for i, strip in enumerate(strips)
        ]
    )


def test_solves_store_factors_without_copying_tile():
    ratings = random_ratings(640, 300, density=0.9)[1:]
    product_factors = np.random.default_rng(0).normal(size=(300, 4))
    packed = packed_strips(ratings, 64)
    baseline_bytes = pa.total_allocated_bytes()
    tile = RatingTile(iter_single_row_batches([packed]), keep_rows=False)
    assert pa.total_allocated_bytes() - baseline_bytes < packed.nbytes / 10
    input_buffer = np.frombuffer(packed["cells"].buffers()[2], np.uint8)
    assert all(np.shares_memory(strip._cells, input_buffer) for strip in tile._strips)
    store_factors, peak_bytes = measure_peak_memory(
        lambda: tile.solve("store", Fit(), product_factors)
    )
    assert peak_bytes < packed.nbytes / 4
    np.testing.assert_allclose(
        store_factors,
        least_squares_rows(ratings, product_factors, Params()),
        atol=1e-10,
    )


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string(), pa.int64()])
@pytest.mark.parametrize("count", [0, 1, 7])
def test_strip_packing_is_independent_of_batch_size(kind, count):
    cells = pa.table(
        {
            "store": pa.array([None, 3, 1, 2, 3, 1, 4]).cast(kind),
            "product": pa.array([7, 8, 7, 7, None, 9, 6]).cast(kind),
            "rating": [1.0, 2.0, 3.0, 0.0, 4.0, -1.0, 5.0],
            "held_out_in": pa.array(
                [[], [0, 2], [1], [], [2], [], [0]], pa.list_(pa.int32())
            ),
        }
    )[:count]
    products = pa.table(
        {"product_block": [1, 0, 0, 1], "product": pa.array([8, 9, 7, None]).cast(kind)}
    )
    expected = pa.record_batch(pack_tiles(cells, products))
    for batch_size in (1, 3, 8):
        compacted = pa.concat_tables(
            compact_cells(cells[start : start + batch_size])
            for start in range(0, 8, batch_size)
        )
        assert pa.record_batch(pack_tiles(compacted, products)) == expected


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_from_blob_respects_slice_offset(kind):
    values = [b"ab", b"", b"cde"]
    assert [
        from_blob(pa.array(values, kind)[row:], np.uint8).tobytes() for row in range(3)
    ] == values
