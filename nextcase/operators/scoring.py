"""Score stores against products, one tile at a time.

Joining the two vector tables would produce a row per pair, most of which would be discarded. Instead,
Spark shuffles vectors into tiles, each tile is scored by matrix multiplication, and tasks emit only the
rows the caller needs. The full cross product is never shuffled. Each task holds its tile's products in
memory and streams the stores in small batches, so memory usage is independent of the tile's store count.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    collect_list,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from nextcase.functions.arrays import (
    Columns,
    build_keyed_batch,
    find_indices,
    to_matrix,
)
from nextcase.functions.columns import dot_product
from nextcase.limits import TILE_PRODUCTS, TILE_STORES
from nextcase.operators.joins import lookup_join, estimate_table_bytes
from nextcase.operators.model import FactorModel
from nextcase.operators.tiling import Tiling, keyed_schema
from nextcase.session import use_small_batches

# Wider vectors, such as those from large ensembles, count proportionally more towards a tile's size.
_TYPICAL_VECTOR_WIDTH = 256

# Maximum splits per store block. A few hundred stores still justify a separate task.
_MAX_SPLITS = 40

# Number of scores a task holds in memory at a time.
_SCORES_PER_CHUNK = 1_000_000

# Smaller chunk size for tasks that emit every score along with additional columns.
_PAIRS_PER_CHUNK = 65_536


class Tile:
    """A subset of one model's stores and products, each sorted by code.

    Store rows may include ``cells``, a list of structs keyed by ``product``.
    """

    def __init__(self, stores: pa.RecordBatch, products: pa.RecordBatch):
        self.stores = stores
        self.products = products

    @cached_property
    def store_vectors(self) -> np.ndarray:
        return to_matrix(self.stores["features"])

    @cached_property
    def product_vectors(self) -> np.ndarray:
        return to_matrix(self.products["features"])

    @cached_property
    def cell_positions(self) -> tuple[np.ndarray, np.ndarray]:
        """Row and column indices of every cell. The column index is -1 for products outside this tile."""
        rows = pc.list_parent_indices(self.stores["cells"]).to_numpy()
        return rows, find_indices(self.cell_field("product"), self.products["product"])

    def cell_field(self, name: str) -> pa.Array:
        """Return the given field for all cells, in `cell_positions` order."""
        return self.stores["cells"].flatten().field(name)

    def cell_matrix(self, name: str) -> np.ndarray:
        """Return the given cell field as a store-by-product matrix, filling missing cells with 0."""
        rows, columns = self.cell_positions
        in_tile = columns >= 0
        values = self.cell_field(name).to_numpy(zero_copy_only=False)
        matrix = np.zeros((len(self.stores), len(self.products)), dtype=values.dtype)
        matrix[rows[in_tile], columns[in_tile]] = values[in_tile]
        return matrix

    def scores(self, decimals: int | None = None) -> np.ndarray:
        """Compute a new store-by-product score matrix, rounded half to even if ``decimals`` is given."""
        scores = self.store_vectors @ self.product_vectors.T
        return scores if decimals is None else scores.round(decimals, out=scores)

    def open_scores(self, decimals: int | None = None) -> np.ndarray:
        """Return `scores`, masking pairs that have a cell with negative infinity."""
        scores = self.scores(decimals)
        if "cells" in self.stores.column_names:
            rows, columns = self.cell_positions
            scores[rows[columns >= 0], columns[columns >= 0]] = -np.inf
        return scores

    def codes(self, rows: np.ndarray, columns: np.ndarray) -> dict[str, pa.Array]:
        """Return the store and product codes at the given row and column indices."""
        return {
            "store": self.stores["store"].take(rows),
            "product": self.products["product"].take(columns),
        }

    def pair_values(self, *fields: str) -> dict[str, pa.Array]:
        """Return the cell ``fields`` for all pairs in row-major order, with nulls for missing cells."""
        if not fields:
            return {}
        rows, columns = self.cell_positions
        cell_indices = np.full((len(self.stores), len(self.products)), -1)
        cell_indices[rows[columns >= 0], columns[columns >= 0]] = np.flatnonzero(
            columns >= 0
        )
        flat_indices = pa.array(cell_indices.ravel(), mask=cell_indices.ravel() < 0)
        return {name: self.cell_field(name).take(flat_indices) for name in fields}

    def chunks(self, scores_per_chunk: int = _SCORES_PER_CHUNK) -> Iterator["Tile"]:
        """Split the tile into chunks of consecutive stores whose scores fit in memory."""
        step = max(1, scores_per_chunk // len(self.products))
        for start in range(0, len(self.stores), step):
            yield Tile(self.stores.slice(start, step), self.products)


def map_tiles(
    model: FactorModel,
    func: Callable[[Tile], Iterable[Columns]],
    schema: str,
    cells: DataFrame | None = None,
    tiling: Tiling | None = None,
) -> DataFrame:
    """Apply ``func`` to every tile and return the ``by`` columns followed by its output columns.

    ``schema`` describes the output columns, with ``{store}`` and ``{product}`` as placeholders for the code
    types. ``cells`` must be unique by store and product, and is attached to each store in all of its tiles.
    Large tiles are processed in batches, each with a subset of the tile's stores and all of its products.
    """
    tiling = tiling or plan_tiling(model)
    by = model.by

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tile in _iter_tiles(batches):
            for columns in func(tile):
                yield build_keyed_batch(dict(zip(by, key)), columns)

    stores = model.stores if cells is None else _stores_with_cells(model, cells, tiling)
    vectors = tiling.to_tiles(stores, "store").unionByName(
        tiling.to_tiles(model.products, "product"), allowMissingColumns=True
    )
    tiles = tiling.route(vectors, col("store_block"), "product_block").drop(
        "store_blocks", "product_blocks"
    )
    keys = (*by, "task", "store_block", "product_block")
    products_first = tiles.sortWithinPartitions(*keys, asc_nulls_first("store"))
    use_small_batches(tiles.sparkSession)
    return products_first.groupBy(*keys).applyInArrow(
        process_group, keyed_schema(vectors, by, schema)
    )


def map_pairs(
    model: FactorModel,
    func: Callable[[Tile], Columns],
    types: Mapping[str, str],
    cells: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to every tile and return one row per store-product pair.

    ``func`` must return the columns declared in ``types``, in row-major order. Python emits one array per
    store, which Spark then explodes. This is cheaper than serializing both codes for every pair.
    """

    def pack_by_store(tile: Tile) -> Iterator[Columns]:
        for chunk in tile.chunks(_PAIRS_PER_CHUNK):
            values, offsets = func(chunk), np.arange(
                len(chunk.stores) + 1, dtype=np.int32
            ) * len(chunk.products)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values[name]) for name in types
            ]
            stores = pa.StructArray.from_arrays(
                [chunk.stores["store"], *list_arrays], ["store", *types]
            )
            arrays = {"_stores": stores, "_products": chunk.products["product"]}
            yield {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in arrays.items()
            }

    fields = ", ".join(f"`{name}`: array<{dtype}>" for name, dtype in types.items())
    schema = f"_stores array<struct<store: {{store}}, {fields}>>, _products array<{{product}}>"
    return (
        map_tiles(model, pack_by_store, schema, cells)
        .select(*model.by, "_products", inline("_stores"))
        .select("*", posexplode("_products").alias("_column", "product"))
        .select(
            *model.by,
            "store",
            "product",
            *(get(f"`{name}`", "_column").alias(name) for name in types),
        )
    )


def plan_tiling(model: FactorModel, whole_catalogue: bool = False) -> Tiling:
    """Plan each model's tiles from its vector counts. Products are not split if ``whole_catalogue`` is set."""
    spark = model.stores.sparkSession
    weighted_count = F.sum(greatest(size("features") / _TYPICAL_VECTOR_WIDTH, lit(1.0)))
    store_stats = model.stores.groupBy(*model.by).agg(
        (weighted_count / TILE_STORES.of(spark)).alias("load")
    )
    product_stats = model.products.groupBy(*model.by).agg(
        ceil(
            weighted_count
            / (weighted_count if whole_catalogue else TILE_PRODUCTS.of(spark))
        ).alias("product_blocks"),
        estimate_table_bytes(model.products.select(*model.by, "product")).alias(
            "catalogue_bytes"
        ),
    )
    agg_exprs = (
        F.max(name).alias(name)
        for name in ("load", "product_blocks", "catalogue_bytes")
    )
    sizes = (
        store_stats.unionByName(product_stats, allowMissingColumns=True)
        .groupBy(*model.by)
        .agg(*agg_exprs)
    )
    return Tiling(sizes, model.by, _MAX_SPLITS)


def score_all(model: FactorModel, cells: DataFrame | None = None) -> DataFrame:
    """Compute ``prediction`` for every store-product pair in each model, including purchased pairs.

    Value columns from ``cells`` are attached without shuffling the cross product, with nulls for missing cells.
    """
    keys = (*model.by, "store", "product")
    value_types = (
        {}
        if cells is None
        else {name: dtype for name, dtype in cells.dtypes if name not in keys}
    )

    def score_tile(tile: Tile) -> Columns:
        return {
            **tile.pair_values(*value_types),
            "prediction": tile.scores().ravel() + 0.0,
        }

    return map_pairs(model, score_tile, {**value_types, "prediction": "double"}, cells)


def score_pairs(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add ``prediction`` to distinct store-product pairs, with null if either vector is missing."""
    stores = model.stores.select(
        *model.by, "store", col("features").alias("_store_vector")
    )
    products = model.products.select(
        *model.by, "product", col("features").alias("_product_vector")
    )
    joined = lookup_join(
        pairs.join(stores, [*model.by, "store"], "left"),
        products,
        [*model.by, "product"],
    )
    return joined.select(
        *pairs.columns,
        dot_product("_store_vector", "_product_vector").alias("prediction"),
    )


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Tile]:
    """Yield one tile per batch of stores. All product rows must precede the store rows."""
    product_batches, products = [], None
    for batch in batches:
        store_offset = batch["store"].null_count
        if store_offset and (
            products is not None or batch["store"][store_offset:].null_count
        ):
            raise RuntimeError("A tile's products must arrive before its stores")
        if products is None:
            product_batches.append(batch.slice(0, store_offset))
            if store_offset < len(batch):
                products = _sort_by_code(pa.concat_batches(product_batches), "product")
                product_batches = []
        if products:
            yield Tile(_sort_by_code(batch, "store"), products)


def _sort_by_code(batch: pa.RecordBatch, axis: str) -> pa.RecordBatch:
    return batch.take(
        pc.sort_indices(batch[axis])[: len(batch) - batch[axis].null_count]
    )


def _stores_with_cells(
    model: FactorModel, cells: DataFrame, tiling: Tiling
) -> DataFrame:
    """Add a ``cells`` array to each store, with null for stores that have no cells.

    Only products in the model are collected, so the array length is bounded by the catalogue size.
    """
    by = model.shared_keys(cells)
    model_products = (
        model.products.select(*by, "product")
        .distinct()
        .withColumn("_modelled", lit(True))
    )
    cell = struct(*(name for name in cells.columns if name not in (*by, "store")))
    # Put store first because Spark sorts fastest when the leading key has high cardinality.
    keys = ["store", *by]
    cells_by_store = (
        lookup_join(
            cells, model_products, [*by, "product"], small=tiling.small_catalogue
        )
        .repartition(*keys)
        .groupBy(*keys)
        .agg(collect_list(when(col("_modelled"), cell)).alias("cells"))
    )
    return model.stores.join(cells_by_store, keys, "left")
