"""Model evaluation metrics: RMSE against ratings and percentile ranks of known purchases."""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    sqrt,
    try_divide,
)

from nextcase.functions.arrays import Columns, count_below
from nextcase.functions.columns import root_mean_square, total
from nextcase.functions.least_squares import excess_squared_error
from nextcase.operators.joins import with_group_values
from nextcase.operators.model import FactorModel
from nextcase.operators.scoring import Tile, map_tiles, score_pairs, plan_tiling
from nextcase.session import cut_lineage


def rmse(
    df: DataFrame,
    actual: str = "rating",
    predicted: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``rmse`` between two columns and the number of ``cells`` compared, per group."""
    error = col(predicted) - col(actual)
    return df.groupBy(*by).agg(
        count(error).alias("cells"), root_mean_square(error).alias("rmse")
    )


def store_rmse(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compute each store's RMSE over its observed cells. The prediction is 0 if a factor vector is missing."""
    return rmse(
        score_pairs(ratings, model).fillna(0.0, ["prediction"]), by=[*model.by, "store"]
    )


def grid_totals(
    ratings: DataFrame, by: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute each group's ``grid_size``, the sum of its ``squared_ratings``, and any ``extra_aggs``."""
    return ratings.groupBy(*by).agg(
        (count_distinct("store") * count_distinct("product")).alias("grid_size"),
        total(F.pow("rating", 2)).alias("squared_ratings"),
        *extra_aggs,
    )


def grid_errors(excess_error: Column) -> list[Column]:
    """Build the ``rmse`` and ``zero_rmse`` columns from `grid_totals` and the summed `excess_squared_error`."""
    sse = {
        "rmse": greatest(col("squared_ratings") + excess_error, lit(0.0)),
        "zero_rmse": "squared_ratings",
    }
    return [
        sqrt(try_divide(error, "grid_size")).alias(name) for name, error in sse.items()
    ]


def grid_rmse(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compute each model's RMSE over the full store-by-product grid of ``ratings``, treating missing ratings as 0.

    The prediction is 0 if a factor vector is missing, and ``zero_rmse`` is the all-zero baseline. Cost scales with
    the number of ratings, not the grid size. ``ratings`` is read three times, so materialize it if it is expensive.
    """

    def compute_excess_error(tile: Tile) -> Iterator[Columns]:
        rated_tile = Tile(
            tile.stores.filter(tile.stores["cells"].is_valid()), tile.products
        )
        for chunk in rated_tile.chunks():
            rows, columns = chunk.cell_positions
            in_tile = columns >= 0
            cells = (
                rows[in_tile],
                columns[in_tile],
                chunk.cell_field("rating").to_numpy()[in_tile],
            )
            yield {
                "added": np.array(
                    [
                        excess_squared_error(
                            chunk.store_vectors, chunk.product_vectors, *cells
                        )
                    ]
                )
            }

    by = model.shared_keys(ratings)
    cells = ratings.select(*by, "store", "product", "rating").fillna(0.0, ["rating"])
    rated_products = cells.select(*by, "product").distinct()
    products = cut_lineage(
        model.products.join(rated_products, [*by, "product"], "left_semi")
    )
    errors = (
        map_tiles(
            replace(model, products=products),
            compute_excess_error,
            "added double",
            cells,
        )
        .unionByName(model.products.select(*model.by, lit(0.0).alias("added")))
        .groupBy(*model.by)
        .agg(F.sum("added").alias("added"))
    )
    totals = grid_totals(cells, by)
    joined = (
        totals.join(errors, by, "left") if by else with_group_values(errors, totals, by)
    )
    return joined.select(
        *model.by, "grid_size", *grid_errors(coalesce("added", lit(0.0)))
    )


def percentile_ranks(model: FactorModel, cells: DataFrame) -> DataFrame:
    """Compute the ``prediction`` and ``percentile`` of each cell where ``wanted`` is true.

    The percentile is the fraction of the store's candidates that score higher, with ties counting as half,
    so 0 is best and 0.5 is random. Candidates are all of the model's products except those where ``wanted``
    is false for that store. Cells missing either factor vector are dropped.
    """
    schema = "store {store}, product {product}, prediction double, higher long, equal long, candidates long"
    keys = [*model.by, "store", "product"]
    cells = cells.select(*keys, "wanted")
    tiling = plan_tiling(model)
    counts = map_tiles(model, _count_tile_competitors, schema, cells, tiling)
    if tiling.most_blocks["product"] > 1:
        # The first pass ranked each cell only within its own tile. Use its score to rank it across all tiles.
        scored = cells.join(counts.select(*keys, "prediction"), keys, "left")
        sums = (F.sum(name).alias(name) for name in ("higher", "equal", "candidates"))
        counts = (
            map_tiles(model, _count_tile_competitors, schema, scored, tiling)
            .groupBy(*keys, "prediction")
            .agg(*sums)
        )
    percentile = (col("higher") + (col("equal") - 1) / 2) / col("candidates")
    return counts.select(*keys, "prediction", percentile.alias("percentile"))


def adoption_ranks(
    model: FactorModel, past_purchases: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Compute each model's mean percentile for ``delivered`` pairs, excluding ``past_purchases`` from the ranking."""
    keys = [*model.by, "store", "product"]
    cells = (
        delivered.select(*keys, lit(True).alias("wanted"))
        .unionByName(past_purchases.select(*keys, lit(False).alias("wanted")))
        .groupBy(*keys)
        .agg(bool_and("wanted").alias("wanted"))
    )
    return (
        percentile_ranks(model, cells)
        .groupBy(*model.by)
        .agg(
            count_distinct("store").alias("stores"),
            count("*").alias("adoptions"),
            avg("percentile").alias("mean_percentile"),
        )
    )


def _count_tile_competitors(tile: Tile) -> Iterator[Columns]:
    """Apply `_count_chunk_competitors` lazily, so each chunk's scores are freed before the next is scored."""
    return map(_count_chunk_competitors, tile.chunks())


def _count_chunk_competitors(chunk: Tile) -> Columns:
    """Count the tile's total, higher-scoring and tied candidates for each cell where ``wanted`` is true."""
    scores = chunk.scores()
    rows, columns = chunk.cell_positions
    in_tile = columns >= 0
    wanted = chunk.cell_field("wanted").to_numpy(zero_copy_only=False)
    if "prediction" in chunk.stores["cells"].type.value_type.names:
        predictions = chunk.cell_field("prediction").to_numpy(zero_copy_only=False)
        rank_mask = wanted
    else:
        predictions = scores[rows, columns]
        rank_mask = wanted & in_tile
    scores[rows[in_tile], columns[in_tile]] = np.where(wanted, predictions, -np.inf)[
        in_tile
    ]
    scores.sort(axis=1)
    rows = rows[rank_mask]
    predictions = predictions[rank_mask]
    n_products = scores.shape[1]
    n_at_or_below = count_below(scores, rows, np.nextafter(predictions, np.inf))
    return {
        "store": chunk.stores["store"].take(rows),
        "product": chunk.cell_field("product").filter(rank_mask),
        "prediction": predictions + 0.0,
        "higher": n_products - n_at_or_below,
        "equal": n_at_or_below - count_below(scores, rows, predictions),
        "candidates": np.count_nonzero(scores > -np.inf, axis=1)[rows],
    }
