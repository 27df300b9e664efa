"""Distributed alternating least squares (ALS), implemented as Spark stages.

Ratings are packed into tiles once and never reshuffled. In each sweep (one ALS iteration), product factors
are shuffled to the tiles, each tile solves its store factors, and each task pre-aggregates the products'
normal equations over its tiles. The partial sums are then shuffled by product and solved. This avoids skew:
a product that every store buys costs one row per task, and no task ever needs all of its buyers. Each stage
processes many groups and fits. Tiles are replicated once per lane, and fits are distributed across lanes.

Only partial equations are shuffled, so store equations are shuffled only if the catalog spans multiple
blocks. If there are enough fits to give each task all tiles of a group, only factors are shuffled, and if
no group is larger than a tile, there is no shuffle at all.

Python workers process a tile one strip (a hash bucket of stores) at a time, so their memory usage is
independent of tile size. Only single-tile sweeps and store equation aggregation load a whole tile.
"""

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from nextcase.functions.arrays import (
    Columns,
    build_keyed_batch,
    iter_single_row_batches,
    to_matrix,
    to_vectors,
)
from nextcase.functions.least_squares import solve_normal_equations
from nextcase.limits import STRIP_RATINGS, TILE_PRODUCTS, TILE_RATINGS
from nextcase.operators.joins import estimate_table_bytes
from nextcase.operators.parameters import Fit
from nextcase.operators.rating_tile import (
    PACKED_SCHEMA,
    RatingTile,
    compact_cells,
    pack_tiles,
)
from nextcase.operators.tiling import Tiling, keyed_schema, other_axis, block_id
from nextcase.session import cut_lineage

# Below an eighth of a full tile, the cost of shuffling equations outweighs the extra parallelism.
_MAX_SPLITS = 8

# Number of tiles whose equations one task computes sequentially and pre-aggregates.
_TILES_PER_TASK = 8

# Maximum number of partial sums merged by one task; beyond this, use tree aggregation.
_FAN_IN = 32

# Sweeps between checkpoints. Bounds recomputation after executor loss and lets older shuffle files be released.
_CHECKPOINT_INTERVAL = 5

# Number of fits whose equations or store factors one task holds in memory at a time.
_FITS_PER_TASK = 4

# With multiple product blocks, store equations are shuffled too, so tiles must be smaller.
_SPLIT_CATALOG_SHRINK_FACTOR = 32

# Unpacked ratings sent to Python per chunk. As rows, they take several times their packed size.
_RATINGS_PER_CHUNK = 32_768

# Sentinel strip ID for product factors. It sorts them ahead of a tile's strips, which all need them.
_ALL_STRIPS = -1

_PARTIAL_SCHEMA = "source long, terms array<double>"
_SOLVED_SCHEMA = "features array<double>, loss double"

# Callback that processes one fit on one tile, given its factor matrices keyed by axis.
TileFunction = Callable[[RatingTile, Fit, dict[str, np.ndarray]], Columns]

# The index and factor matrices of each fit routed to a tile.
FitInputs = Iterator[tuple[int, dict[str, np.ndarray]]]

# Callback that processes all fits on one tile, given its group key.
TileVisitor = Callable[
    [dict[str, pa.Scalar], RatingTile, FitInputs], Iterator[pa.RecordBatch]
]

# Callback that converts summed equations to output columns, given their fit index and source ID.
Finalizer = Callable[[int, int, np.ndarray], Columns]


class TrainingMatrix:
    """Context manager that packs ratings into cached tiles for ALS training.

    ``ratings`` has one row per cell, plus a ``held_out_in`` column if fits use holdout splits. If
    ``products`` is given, it defines the matrix columns exactly. ``concurrent_fits`` is the workload of a
    sweep, measured in fits of the largest size. Set ``has_queued_fits`` if pending fits could keep the
    cores busy, so that tiles are not split just to increase parallelism.

    Methods take and return factor DataFrames with the ``by`` columns, ``fit``, a store or product code and
    ``features``, where ``fit`` is an index into ``fits``.
    """

    def __init__(
        self,
        ratings: DataFrame,
        by: Sequence[str] = (),
        products: DataFrame | None = None,
        concurrent_fits: int = 1,
        has_queued_fits: bool = False,
    ):
        self._by = tuple(by)
        self._layout = (*by, "store_blocks", "product_blocks")
        self._place = (*self._layout, "product_block", "store_block", "lane", "task")
        catalog = cut_lineage(_build_catalog(ratings, products, by))
        max_splits = 1 if has_queued_fits else _MAX_SPLITS
        self._tiling = Tiling(
            _group_sizes(catalog, by), by, max_splits, concurrent_fits, _TILES_PER_TASK
        )
        blocks = self._tiling.most_blocks
        # Per axis, the number of tasks that contribute partial equations to each code.
        self._sources = {
            "store": blocks["product"],
            "product": min(blocks["store"], self._tiling.tasks_per_lane),
        }
        self._spans_tiles = max(blocks.values()) > 1
        spark = ratings.sparkSession
        num_strips = (
            self._tiling.fullest_block
            * TILE_RATINGS.of(spark)
            / STRIP_RATINGS.of(spark)
        )
        # Strips per tile, keyed by whether the catalog spans multiple product blocks.
        self._strips = {
            False: math.ceil(num_strips),
            True: math.ceil(num_strips / _SPLIT_CATALOG_SHRINK_FACTOR),
        }
        self._parcels = math.ceil(
            min(num_strips, 1) * STRIP_RATINGS.of(spark) / _RATINGS_PER_CHUNK
        )
        self._cells = self._tiling.with_block_counts(_cells(ratings, by)).withColumn(
            "store_block", block_id("store")
        )
        self._tiles = self._pack(catalog.where("modelled").select(*by, "product"))

    def __enter__(self) -> Self:
        self._tiles.persist().count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._tiles.unpersist()

    def fit_products(self, fits: Sequence[Fit], seed: int) -> DataFrame:
        """Train every fit from a random initialization and return the materialized product factors."""
        initial = self._start(fits, seed, sweep_in_place=not self._spans_tiles)
        if not self._spans_tiles:
            return cut_lineage(initial)
        results = [
            self.sweeps(
                initial.where(col("fit").isin(*fit_ids)),
                fits,
                fits[fit_ids[0]].params.iterations,
            )
            for fit_ids in self._passes(fits)
        ]
        return reduce(DataFrame.unionByName, results)

    def sweeps(
        self, products: DataFrame, fits: Sequence[Fit], iterations: int
    ) -> DataFrame:
        """Run ``iterations`` sweeps and return the materialized product factors."""
        if iterations and not self._spans_tiles:
            return cut_lineage(
                self._sweep_in_place(products, fits, iterations).drop("loss")
            )
        for iteration in range(1, iterations + 1):
            products = self.sweep(products, fits).drop("loss")
            if iteration == iterations or iteration % _CHECKPOINT_INTERVAL == 0:
                products = cut_lineage(products)
        return products

    def sweep(self, products: DataFrame, fits: Sequence[Fit]) -> DataFrame:
        """Solve the store factors, then the product factors. The ``loss`` column sums to each fit's total loss."""
        if not self._spans_tiles:
            return self._sweep_in_place(products, fits, 1)
        return self._solve("product", self._with_stores(products, fits), fits)

    def solve_stores(self, products: DataFrame, fits: Sequence[Fit]) -> DataFrame:
        """Return the store factors that minimize the loss for the given product factors."""
        results = [
            self._solve_stores(products.where(col("fit").isin(*ids)), fits)
            for ids in self._passes(fits)
        ]
        return reduce(DataFrame.unionByName, results)

    def product_equations(self, stores: DataFrame, fits: Sequence[Fit]) -> DataFrame:
        """Sum each product's normal equation ``terms``. Requires factors for every store in the matrix."""
        partials = self._sum_in_tasks(
            "product", {"store": stores}, fits, _emit_partial_sums, _PARTIAL_SCHEMA
        )
        return self._gather("product", partials, until=1).select(
            *self._by, "fit", "product", "terms"
        )

    def squared_errors(self, products: DataFrame, fits: Sequence[Fit]) -> DataFrame:
        """Return each fit's ``added`` error over the grid, ``held_out`` cell count and ``held_out_error``."""
        schema = "added double, held_out long, held_out_error double"
        per_tile = self._visit(
            self._with_stores(products, fits), fits, RatingTile.squared_errors, schema
        )
        sums = (
            F.sum(name).alias(name) for name in ("added", "held_out", "held_out_error")
        )
        return per_tile.groupBy(*self._by, "fit").agg(*sums)

    def _passes(self, fits: Sequence[Fit]) -> Iterator[Sequence[int]]:
        """Yield batches of fit indices. Multi-tile batches share an iteration count and are sized for task memory."""
        if not self._spans_tiles:
            yield range(len(fits))
            return
        for iterations in sorted({fit.params.iterations for fit in fits}):
            fit_ids = [
                fit_id
                for fit_id, fit in enumerate(fits)
                if fit.params.iterations == iterations
            ]
            yield from itertools.batched(fit_ids, _FITS_PER_TASK * self._tiling.lanes)

    def _pack(self, products: DataFrame) -> DataFrame:
        """Pack cells into strips, replicated per lane, then partition and sort them for downstream cogroups.

        A strip's cells reach Python in chunks (the ``parcel`` column), and its products arrive with the last one.
        """
        tiling = self._tiling
        keys = (*self._layout, "store_block", "strip")
        strips = self._strip_count()
        cells = self._cells.withColumn("strip", self._strip_of("store"))
        products = tiling.to_tiles(products, "product").withColumn(
            "strip", explode(sequence(lit(0), strips - 1))
        )
        cells = cells.withColumn(
            "parcel", pmod(F.hash("store", "strip"), lit(self._parcels))
        )
        products = products.withColumn("parcel", lit(self._parcels - 1))
        buffer = _StripCellBuffer()

        def pack_strip(
            key: tuple[pa.Scalar, ...], cells: pa.Table, products: pa.Table
        ) -> pa.Table:
            buffer.add(repr([part.as_py() for part in key[:-1]]), cells)
            if not len(products):
                return pa.table({})
            return pa.table(
                build_keyed_batch(
                    dict(zip(keys, key)), pack_tiles(buffer.take(), products)
                )
            )

        # Both sides may derive from the ratings, so re-alias their columns to avoid ambiguity in the cogroup.
        sides = (side.toDF(*side.columns) for side in (cells, products))
        left, right = (
            tiling.route(side, col("store_block")).groupBy(*keys, "task", "parcel")
            for side in sides
        )
        packed = left.cogroup(right).applyInArrow(
            pack_strip, keyed_schema(cells, keys, PACKED_SCHEMA)
        )
        replicated = packed.withColumn(
            "lane", explode(sequence(lit(0), lit(tiling.lanes - 1)))
        )
        return self._to_tasks(replicated).sortWithinPartitions(*self._place, "strip")

    def _strip_count(self) -> Column:
        return when(col("product_blocks") > 1, self._strips[True]).otherwise(
            self._strips[False]
        )

    def _strip_of(self, axis: str) -> Column:
        return (
            pmod(F.hash("store"), self._strip_count())
            if axis == "store"
            else lit(_ALL_STRIPS)
        )

    def _to_tasks(self, df: DataFrame) -> DataFrame:
        routing_key = col("store_block") * self._tiling.lanes + col("lane")
        return self._tiling.route(df, routing_key, "product_block")

    def _start(self, fits: Sequence[Fit], seed: int, sweep_in_place: bool) -> DataFrame:
        """Randomly initialize product factors on the tiles of each group's first store block."""
        by = self._by
        tile_keys = self._place
        num_lanes = self._tiling.lanes

        def init_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tiles = itertools.groupby(
                iter_single_row_batches(batches),
                lambda strip: strip.select(tile_keys).to_pylist(),
            )
            for _, (first, *rest) in tiles:
                tile = RatingTile([first, *rest], keep_rows=True)
                for fit_id in _sort_by_repeat(
                    range(first["lane"][0].as_py(), len(fits), num_lanes), fits
                ):
                    fit = fits[fit_id]
                    factors = tile.random_products(fit, seed)
                    if sweep_in_place:
                        factors = tile.sweep(fit, factors, fit.params.iterations)
                    columns = {
                        "product": tile.codes["product"],
                        "features": to_vectors(factors),
                    }
                    yield _build_fit_batch(
                        {name: first[name][0] for name in by}, fit_id, columns
                    )

        schema = keyed_schema(
            self._cells, by, "fit int, product {product}, features array<double>"
        )
        # Every strip lists the products, so one is enough unless the ratings are needed too.
        is_required = (col("store_block") == 0) & (
            lit(sweep_in_place) | (col("strip") == 0)
        )
        return self._tiles.where(is_required).mapInArrow(init_factors, schema)

    def _sweep_in_place(
        self, products: DataFrame, fits: Sequence[Fit], iterations: int
    ) -> DataFrame:
        def sweep(
            tile: RatingTile, fit: Fit, factors: dict[str, np.ndarray]
        ) -> Columns:
            stores = tile.solve(
                "store", fit, tile.sweep(fit, factors["product"], iterations - 1)
            )
            solved, loss = solve_normal_equations(
                tile.equations("product", fit, stores), fit.params.regularization
            )
            return {
                "product": tile.codes["product"],
                "features": to_vectors(solved),
                "loss": loss,
            }

        updated = self._visit(
            {"product": products},
            fits,
            sweep,
            f"product {{product}}, {_SOLVED_SCHEMA}",
            whole=True,
        )
        return updated.drop("store_blocks", "product_blocks")

    def _solve_stores(self, products: DataFrame, fits: Sequence[Fit]) -> DataFrame:
        if self._tiling.most_blocks["product"] > 1:
            return self._solve("store", {"product": products}, fits)

        def solve(
            tile: RatingTile, fit: Fit, factors: dict[str, np.ndarray]
        ) -> Columns:
            return {
                "store": tile.codes["store"],
                "features": to_vectors(tile.solve("store", fit, factors["product"])),
            }

        stores = self._visit(
            {"product": products}, fits, solve, "store {store}, features array<double>"
        )
        return stores.select(*self._by, "fit", "store", "features")

    def _with_stores(
        self, products: DataFrame, fits: Sequence[Fit]
    ) -> dict[str, DataFrame]:
        """Return the product factors, plus the solved store factors unless each tile can solve them locally."""
        if self._tiling.most_blocks["product"] == 1:
            return {"product": products}
        products = cut_lineage(products)
        return {"product": products, "store": self.solve_stores(products, fits)}

    def _visit(
        self,
        factors: dict[str, DataFrame],
        fits: Sequence[Fit],
        func: TileFunction,
        schema: str,
        whole: bool = False,
    ) -> DataFrame:
        """Shuffle ``factors`` to their tiles and apply ``func`` per fit to each strip, or each tile if ``whole``."""

        def map_fits(
            group: dict[str, pa.Scalar], tile: RatingTile, inputs: FitInputs
        ) -> Iterator[pa.RecordBatch]:
            for fit_id, matrices in inputs:
                yield _build_fit_batch(
                    group, fit_id, func(tile, fits[fit_id], matrices)
                )

        return self._send(factors, fits, map_fits, schema, whole)

    def _send(
        self,
        factors: dict[str, DataFrame],
        fits: Sequence[Fit],
        visitor: TileVisitor,
        schema: str,
        whole: bool,
    ) -> DataFrame:
        """Cogroup ``factors`` with their tiles and call ``visitor`` on every tile, even those with no factors.

        Unless ``whole`` is set, each strip is processed as a separate tile.
        """
        layout = self._layout
        axes = list(factors)
        sweeps_in_place = whole and not self._spans_tiles
        cache = _TileVectorCache()

        def process_tile(
            key: tuple[pa.Scalar, ...], packed: pa.Table, vectors: pa.Table
        ) -> pa.Table:
            if not whole:
                *tile_key, strip = (part.as_py() for part in key)
                vectors = cache.for_strip(repr(tile_key), strip, vectors)
            if not len(packed):
                return pa.table({})
            fit_ids = _sort_by_repeat(
                pc.unique(vectors["fit"]).to_pylist() if len(vectors) else [], fits
            )
            reuse_rows = len({fits[fit_id].repeat_no for fit_id in fit_ids}) < len(
                fit_ids
            )
            tile = RatingTile(
                iter_single_row_batches(packed.to_batches()),
                keep_rows=sweeps_in_place or reuse_rows,
            )
            by_fit = (
                (fit_id, vectors.filter(pc.equal(vectors["fit"], fit_id)))
                for fit_id in fit_ids
            )
            matrices = (
                (fit_id, {axis: _to_sorted_matrix(rows, axis) for axis in axes})
                for fit_id, rows in by_fit
            )
            results = list(visitor(dict(zip(layout, key)), tile, matrices))
            return pa.Table.from_batches(results) if results else pa.table({})

        factor_dfs = [
            self._tiling.to_tiles(df.select(*self._by, "fit", axis, "features"), axis)
            for axis, df in factors.items()
        ]
        factor_dfs = [
            df.withColumn("strip", self._strip_of(axis))
            for axis, df in zip(axes, factor_dfs)
        ]
        routed = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            factor_dfs,
        )
        routed = self._to_tasks(
            routed.withColumn("lane", col("fit") % self._tiling.lanes)
        )
        keys = self._place if whole else (*self._place, "strip")
        cogrouped = self._tiles.groupBy(*keys).cogroup(routed.groupBy(*keys))
        return cogrouped.applyInArrow(
            process_tile, keyed_schema(self._cells, layout, f"fit int, {schema}")
        )

    def _solve(
        self, axis: str, factors: dict[str, DataFrame], fits: Sequence[Fit]
    ) -> DataFrame:
        """Aggregate each code's partial normal equations across all tiles and solve them."""

        def solve(fit: int, bundle: int, terms: np.ndarray) -> Columns:
            features, loss = solve_normal_equations(
                terms, fits[fit].params.regularization
            )
            return {"features": to_vectors(features), "loss": loss}

        if self._sources[axis] == 1:
            solved = self._sum_in_tasks(axis, factors, fits, solve, _SOLVED_SCHEMA)
        else:
            partials = self._sum_in_tasks(
                axis, factors, fits, _emit_partial_sums, _PARTIAL_SCHEMA
            )
            solved = self._add_up(
                axis, self._gather(axis, partials, until=_FAN_IN), solve, _SOLVED_SCHEMA
            )
        return solved.select(
            *self._by, "fit", axis, "features", *(["loss"] if axis == "product" else [])
        )

    def _sum_in_tasks(
        self,
        axis: str,
        factors: dict[str, DataFrame],
        fits: Sequence[Fit],
        finalize: Finalizer,
        schema: str,
    ) -> DataFrame:
        """Pre-aggregate the equations of each task's tiles into one row per code and fit, without a shuffle.

        `_to_tasks` routes all tiles of a source to the same task, and every task attempt starts with its own
        empty copy of the sums. A separate aggregation step would need a second Python worker per task.
        """
        fixed_axis = other_axis(axis)
        num_sources = self._sources[axis]
        whole = axis == "store"
        strip_counts = self._strips
        sums, visit_counts = defaultdict(dict), Counter()

        def accumulate(
            group: dict[str, pa.Scalar], tile: RatingTile, inputs: FitInputs
        ) -> Iterator[pa.RecordBatch]:
            source = tile.blocks[fixed_axis] % num_sources
            key = (*map(repr, group.values()), tile.blocks[axis], source)
            for fit_id, matrices in inputs:
                sums[key][fit_id] = tile.add_equations(
                    sums[key].get(fit_id), axis, fits[fit_id], matrices
                )
            visit_counts[key] += 1
            per_tile = 1 if whole else strip_counts[group["product_blocks"].as_py() > 1]
            if visit_counts[key] == per_tile * len(
                range(source, group[f"{fixed_axis}_blocks"].as_py(), num_sources)
            ):
                del visit_counts[key]
                for fit_id, terms in sums.pop(key, {}).items():
                    yield _build_fit_batch(
                        group,
                        fit_id,
                        {axis: tile.codes[axis], **finalize(fit_id, source, terms)},
                    )

        return self._send(
            factors, fits, accumulate, f"{axis} {{{axis}}}, {schema}", whole
        )

    def _gather(self, axis: str, partials: DataFrame, until: int) -> DataFrame:
        """Tree-aggregate partial equations down to at most ``until`` partial sums per code."""
        num_sources = self._sources[axis]
        while num_sources > until:
            partials = self._add_up(axis, partials, _emit_partial_sums, _PARTIAL_SCHEMA)
            num_sources = math.ceil(num_sources / _FAN_IN)
        return partials

    def _add_up(
        self, axis: str, partials: DataFrame, finalize: Finalizer, schema: str
    ) -> DataFrame:
        """Sum up to `_FAN_IN` sources per code in a deterministic order. Each group is about the size of a tile."""
        group_cols = (*self._layout, "fit")

        def merge_partials(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([(axis, "ascending"), ("source", "ascending")])
            codes = pc.unique(rows[axis])
            terms = to_matrix(rows["terms"])
            summed = terms.reshape(len(codes), -1, terms.shape[1]).sum(axis=1)
            result = finalize(rows["fit"][0].as_py(), rows["bundle"][0].as_py(), summed)
            return pa.table(
                build_keyed_batch(dict(zip(group_cols, key)), {axis: codes, **result})
            )

        num_sources = least(
            f"{other_axis(axis)}_blocks", lit(min(_FAN_IN, self._sources[axis]))
        )
        num_slices = col(f"{axis}_blocks") * num_sources
        sliced = partials.withColumns(
            {
                "slice": pmod(xxhash64(axis), num_slices),
                "bundle": floor(col("source") / _FAN_IN),
            }
        )
        return (
            self._tiling.route(sliced, col("fit") * num_slices + col("slice"), "bundle")
            .groupBy(*group_cols, "slice", "bundle", "task")
            .applyInArrow(
                merge_partials, keyed_schema(partials, (*group_cols, axis), schema)
            )
        )


class _StripCellBuffer:
    """Buffers a strip's cells in compact form while a task reads its chunks."""

    def __init__(self):
        self._begun: set[str] = set()
        self._strip: str | None = None
        self._parcels: list[pa.Table] = []

    def add(self, strip_key: str, cells: pa.Table) -> None:
        if strip_key != self._strip:
            if strip_key in self._begun:
                raise RuntimeError(
                    "A strip's parcels must arrive together, with its products in the last"
                )
            self._begun.add(strip_key)
            self._strip, self._parcels = strip_key, []
        self._parcels.append(compact_cells(cells))

    def take(self) -> pa.Table:
        """Return all cells of the current strip and reset the buffer. The strip cannot be added to again."""
        chunks, self._strip, self._parcels = self._parcels, None, []
        return pa.concat_tables(chunks)


class _TileVectorCache:
    """Caches a tile's product factors while a task reads its strips, so that they are shuffled only once."""

    def __init__(self):
        self._tile: str | None = None
        self._products: list[pa.Table] = []

    def for_strip(self, tile_key: str, strip: int, vectors: pa.Table) -> pa.Table:
        """Return a strip's ``vectors`` combined with the product factors shared by all strips of its tile."""
        if tile_key != self._tile:
            self._tile, self._products = tile_key, []
        elif strip == _ALL_STRIPS:
            raise RuntimeError("A tile's product vectors must arrive before its strips")
        if strip == _ALL_STRIPS:
            self._products = [vectors]
            return vectors
        tables = [table for table in (*self._products, vectors) if len(table)]
        return pa.concat_tables(tables) if tables else vectors


def _cells(ratings: DataFrame, by: Sequence[str]) -> DataFrame:
    held_out_in = (
        col("held_out_in")
        if "held_out_in" in ratings.columns
        else array().cast("array<int>")
    )
    rating = coalesce(col("rating").cast("double"), lit(0.0))
    return ratings.select(
        *by,
        "store",
        "product",
        rating.alias("rating"),
        held_out_in.alias("held_out_in"),
    )


def _build_catalog(
    ratings: DataFrame, products: DataFrame | None, by: Sequence[str]
) -> DataFrame:
    """Return every product with its ``cells`` count and a ``modelled`` flag marking inclusion in the model."""
    keys = [*by, "product"]
    counts = ratings.groupBy(*keys).agg(count("*").alias("cells"))
    if products is None:
        return counts.withColumn("modelled", lit(True))
    return counts.join(
        products.select(*keys, lit(True).alias("modelled")), keys, "full"
    )


def _group_sizes(catalog: DataFrame, by: Sequence[str]) -> DataFrame:
    spark = catalog.sparkSession
    num_blocks = ceil(count("modelled") / TILE_PRODUCTS.of(spark))
    load = F.sum("cells") / TILE_RATINGS.of(spark) * _shrink_factor(num_blocks)
    catalog_bytes = estimate_table_bytes(catalog.select(*by, "product")).alias(
        "catalogue_bytes"
    )
    return catalog.groupBy(*by).agg(
        load.alias("load"), num_blocks.alias("product_blocks"), catalog_bytes
    )


def _shrink_factor(product_blocks: Column) -> Column:
    return when(product_blocks > 1, _SPLIT_CATALOG_SHRINK_FACTOR).otherwise(1)


def _build_fit_batch(
    group: dict[str, pa.Scalar], fit_id: int, columns: Columns
) -> pa.RecordBatch:
    return build_keyed_batch({**group, "fit": pa.scalar(fit_id, pa.int32())}, columns)


def _emit_partial_sums(fit: int, bundle: int, terms: np.ndarray) -> Columns:
    return {"source": np.full(len(terms), bundle), "terms": to_vectors(terms)}


def _to_sorted_matrix(vectors: pa.Table, axis: str) -> np.ndarray:
    order = pc.sort_indices(vectors[axis]).to_numpy()[
        : len(vectors) - vectors[axis].null_count
    ]
    return to_matrix(vectors["features"])[order]


def _sort_by_repeat(fit_ids: Sequence[int], fits: Sequence[Fit]) -> list[int]:
    """Sort fit indices by holdout repeat, so that a tile prepares its rows only once per split."""
    return sorted(fit_ids, key=lambda fit_id: fits[fit_id].repeat_no or 0)
