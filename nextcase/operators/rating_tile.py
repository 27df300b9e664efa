"""Tiles of training ratings: the packed format for caching and the in-memory view used by a task.

A tile is split into strips, each holding a subset of its stores. Strips are packed and processed one at a
time, so a task needs working memory for only one strip, and a strip's vectors stay in the CPU cache.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextcase.functions.arrays import Columns, from_blob, find_indices, to_blob
from nextcase.functions.least_squares import (
    SparseRows,
    excess_squared_error,
    score_pairs,
    compute_shared_terms,
    solve_normal_equations,
    init_factors,
)
from nextcase.operators.parameters import Fit
from nextcase.operators.tiling import other_axis

PACKED_SCHEMA = "product_block long, leads boolean, stores array<{store}>, products array<{product}>, cells binary, hidden binary"

_CELL_DTYPE = np.dtype([("store", "<i4"), ("product", "<i4"), ("rating", "<f8")])


def compact_cells(cells: pa.Table) -> pa.Table:
    """Copy the columns that `pack_tiles` needs, dictionary-encoding the store and product codes."""
    codes = {
        axis: cells[axis].combine_chunks().dictionary_encode()
        for axis in ("store", "product")
    }
    return pa.table(
        {
            **codes,
            **{
                name: cells[name].combine_chunks() for name in ("rating", "held_out_in")
            },
        }
    )


def pack_tiles(cells: pa.Table, products: pa.Table) -> Columns:
    """Pack one strip of stores into one row per product block, replacing codes with indices.

    ``leads`` flags the first row, and ``hidden`` is a holdout bitmask with one bit per repeat and cell.
    Cells with a zero rating are dropped, but their stores are still listed.
    """
    stores = pc.dictionary_decode(pc.unique(cells["store"])).sort()
    cells = cells.filter(pc.not_equal(cells["rating"], 0))
    products = products.sort_by(
        [("product_block", "ascending"), ("product", "ascending")]
    )
    codes = products["product"].combine_chunks()
    packed = np.empty(len(cells), _CELL_DTYPE)
    packed["store"], packed["product"] = find_indices(
        cells["store"], stores
    ), find_indices(cells["product"], codes)
    packed["rating"] = cells["rating"].to_numpy()
    repeats = pc.list_flatten(cells["held_out_in"]).to_numpy()
    held_out = np.zeros((repeats.max(initial=-1) + 1, len(cells)), dtype=bool)
    held_out[
        repeats,
        pc.list_parent_indices(cells["held_out_in"].combine_chunks()).to_numpy(),
    ] = True

    order = np.lexsort((packed["store"], packed["product"]))
    blocks, block_offsets = np.unique(
        products["product_block"].to_numpy(), return_index=True
    )
    tiles = np.split(order, np.searchsorted(packed["product"][order], block_offsets))[
        1:
    ]
    for indices, offset in zip(tiles, block_offsets):
        packed["product"][indices] -= offset
    return {
        "product_block": blocks,
        "leads": block_offsets == 0,
        "stores": pa.repeat(pa.scalar(stores, pa.list_(stores.type)), len(blocks)),
        "products": pa.ListArray.from_arrays(
            np.append(block_offsets, len(codes)).astype(np.int32), codes
        ),
        "cells": pa.chunked_array(
            [to_blob(packed[indices]) for indices in tiles], pa.binary()
        ).combine_chunks(),
        "hidden": pa.array(
            [np.packbits(held_out[:, indices], axis=1).tobytes() for indices in tiles],
            pa.binary(),
        ),
    }


class RatingTile:
    """The ratings for one block of stores and one block of products, both sorted by code.

    ``keep_rows`` caches each strip's sparse rows for the next iteration or fit, doubling the ratings' memory use.
    Methods that take ``vectors`` keyed by axis solve for the store vectors strip by strip if they are not given.
    """

    def __init__(self, packed: Iterable[pa.RecordBatch], keep_rows: bool):
        strips = sorted(packed, key=lambda strip: strip["strip"][0].as_py())
        stores_by_strip = [strip["stores"].flatten() for strip in strips]
        stores = pa.concat_arrays(stores_by_strip)
        order = pc.sort_indices(stores).to_numpy()
        indices_by_strip = np.split(
            np.argsort(order), np.cumsum([len(codes) for codes in stores_by_strip])
        )
        self.codes = {
            "store": stores.take(order),
            "product": strips[0]["products"].flatten(),
        }
        self.blocks = {
            axis: strips[0][f"{axis}_block"][0].as_py() for axis in self.codes
        }
        self._leads = strips[0]["leads"][0].as_py()
        self._strips = [
            _Strip(strip, indices, keep_rows)
            for strip, indices in zip(strips, indices_by_strip)
        ]

    def random_products(self, fit: Fit, seed: int) -> np.ndarray:
        """Return the random initial product vectors for ``fit``."""
        codes = self.codes["product"].to_numpy(zero_copy_only=False)
        return init_factors(codes, fit.params.factors, seed, fit.repeat_no or 0)

    def solve(self, axis: str, fit: Fit, fixed_vectors: np.ndarray) -> np.ndarray:
        """Solve for the vectors of ``axis``. The tile must span the entire other axis."""
        alpha = fit.params.alpha
        regularization = fit.params.regularization
        if len(self._strips) == 1:
            return (
                self._strips[0]
                .training_rows(axis, fit)
                .solve(fixed_vectors, alpha, regularization)
            )
        if axis == "product":
            return solve_normal_equations(
                self.equations(axis, fit, fixed_vectors), regularization
            )[0]
        store_vectors = np.empty((len(self.codes[axis]), fixed_vectors.shape[1]))
        for strip in self._strips:
            store_vectors[strip.stores] = strip.training_rows(axis, fit).solve(
                fixed_vectors, alpha, regularization
            )
        return store_vectors

    def sweep(
        self, fit: Fit, product_vectors: np.ndarray, iterations: int
    ) -> np.ndarray:
        """Run the given number of ALS iterations and return the product vectors. The tile must span both axes."""
        for _ in range(iterations):
            product_vectors = self.solve(
                "product", fit, self.solve("store", fit, product_vectors)
            )
        return product_vectors

    def equations(self, axis: str, fit: Fit, fixed_vectors: np.ndarray) -> np.ndarray:
        """Return this tile's contribution to the normal equations of ``axis``."""
        return self.add_equations(None, axis, fit, {other_axis(axis): fixed_vectors})

    def add_equations(
        self,
        terms: np.ndarray | None,
        axis: str,
        fit: Fit,
        vectors: dict[str, np.ndarray],
    ) -> np.ndarray:
        """Add this tile's normal-equation terms for ``axis`` to ``terms`` in place, or to zeros if it is ``None``."""
        num_factors = next(iter(vectors.values())).shape[1]
        shared_terms = compute_shared_terms(
            vectors["product"] if axis == "store" else np.empty((0, num_factors))
        )
        if terms is None:
            terms = np.zeros((len(self.codes[axis]), len(shared_terms)))
        for strip in self._strips:
            if axis == "store":
                strip_terms = terms[strip.stores]
                strip.training_rows(axis, fit).add_equations(
                    strip_terms, vectors["product"], fit.params.alpha
                )
                terms[strip.stores] = strip_terms
                continue
            store_vectors = strip.store_vectors(fit, vectors)
            strip.training_rows(axis, fit).add_equations(
                terms, store_vectors, fit.params.alpha
            )
            shared_terms += compute_shared_terms(store_vectors)
            if self._leads:
                # Add the stores' regularization penalty to a single product, so the total loss counts it once.
                terms[0, -1] += fit.params.regularization * np.vdot(
                    store_vectors, store_vectors
                )
        terms += shared_terms
        return terms

    def squared_errors(self, fit: Fit, vectors: dict[str, np.ndarray]) -> Columns:
        """Return this tile's contribution to the squared error over the full matrix and over the held-out cells."""
        strip_errors = [strip.squared_errors(fit, vectors) for strip in self._strips]
        return {
            name: np.array([sum(errors[name] for errors in strip_errors)])
            for name in strip_errors[0]
        }


class _Strip:
    """The ratings for a subset of a tile's stores. ``stores`` holds their indices within the tile."""

    def __init__(self, packed: pa.RecordBatch, stores: np.ndarray, keep_rows: bool):
        self.stores = stores
        self._heights = {"store": len(stores), "product": len(packed["products"][0])}
        self._cells = from_blob(packed["cells"], _CELL_DTYPE)
        self._hidden = from_blob(packed["hidden"], np.uint8)
        self._keep_rows = keep_rows
        self._arranged: dict[str, tuple[int | None, SparseRows]] = {}

    def store_vectors(self, fit: Fit, vectors: dict[str, np.ndarray]) -> np.ndarray:
        """Return this strip's store vectors, solving for them from the product vectors if they are not given."""
        if "store" in vectors:
            return vectors["store"][self.stores]
        return self.training_rows("store", fit).solve(
            vectors["product"], fit.params.alpha, fit.params.regularization
        )

    def squared_errors(
        self, fit: Fit, vectors: dict[str, np.ndarray]
    ) -> dict[str, float]:
        factors = self.store_vectors(fit, vectors), vectors["product"]
        cells = self._cells
        held_out = self._cells.compress(self._hidden_in(fit))
        residuals = (
            score_pairs(*factors, held_out["store"], held_out["product"])
            - held_out["rating"]
        )
        excess_error = excess_squared_error(
            *factors, cells["store"], cells["product"], cells["rating"]
        )
        return {
            "added": excess_error,
            "held_out": len(held_out),
            "held_out_error": residuals @ residuals,
        }

    def training_rows(self, axis: str, fit: Fit) -> SparseRows:
        if axis in self._arranged and self._arranged[axis][0] == fit.repeat_no:
            return self._arranged[axis][1]
        train_cells = self._cells.compress(
            (self._cells["rating"] > 0) & ~self._hidden_in(fit)
        )
        rows = SparseRows(
            train_cells[axis],
            train_cells[other_axis(axis)],
            train_cells["rating"],
            self._heights[axis],
        )
        if self._keep_rows:
            self._arranged[axis] = fit.repeat_no, rows
        return rows

    def _hidden_in(self, fit: Fit) -> np.ndarray:
        bytes_per_repeat = (len(self._cells) + 7) // 8
        if fit.repeat_no is None or fit.repeat_no * bytes_per_repeat >= len(
            self._hidden
        ):
            return np.zeros(len(self._cells), dtype=bool)
        return np.unpackbits(
            self._hidden[fit.repeat_no * bytes_per_repeat :], count=len(self._cells)
        ).view(bool)
