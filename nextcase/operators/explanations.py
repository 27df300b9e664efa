"""Explain recommendations by decomposing scores into per-purchase contributions (Hu, Koren and Volinsky, 2008).

A store's factor vector is ``inv(A) @ sum(w * y)`` over its purchases, so its score for a product ``i`` is a sum with
one term, ``w(j) * y(i).T @ inv(A) @ y(j)``, for each purchase ``j``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from nextcase.functions.arrays import Columns
from nextcase.operators.holdout import filter_positive_cells
from nextcase.operators.model import FactorModel
from nextcase.operators.offers import OFFER_SCHEMA
from nextcase.operators.parameters import Params
from nextcase.operators.scoring import Tile, map_tiles, plan_tiling
from nextcase.session import cut_lineage


def recommend_with_explanations(
    ratings: DataFrame,
    products: DataFrame,
    params: Params,
    by: Sequence[str] = (),
    n: int = 5,
    max_reasons: int = 3,
) -> DataFrame:
    """Recommend the top ``n`` unpurchased products to each store that has purchased any of ``products``.

    ``reasons`` lists the purchases with the largest ``contributions``, and ``remainder`` is the sum of the rest.
    Scores are rounded to two decimals before ranking, and ties are broken by product code. Each task holds
    a block of stores and all product vectors of their group in memory.
    """
    purchases = filter_positive_cells(ratings).select(*by, "store", "product", "rating")
    # Store vectors are computed within each tile, so an empty placeholder is enough here.
    stores = cut_lineage(purchases.select(*by, "store").distinct()).withColumn(
        "features", array().cast("array<float>")
    )
    model = FactorModel(stores, products, tuple(by))
    schema = f"{OFFER_SCHEMA}, reasons array<{{product}}>, contributions array<double>, remainder double"

    def explain(tile: Tile) -> Iterator[Columns]:
        for chunk in tile.chunks():
            yield from _explain_tile(chunk, params, n, max_reasons)

    return map_tiles(
        model, explain, schema, purchases, plan_tiling(model, whole_catalogue=True)
    )


def _explain_tile(
    tile: Tile, params: Params, n: int, max_reasons: int
) -> Iterator[Columns]:
    vectors = tile.product_vectors
    codes = tile.products["product"]
    regularized_gram = vectors.T @ vectors + params.regularization * np.eye(
        vectors.shape[1]
    )
    results = []
    for row, ratings in enumerate(tile.cell_matrix("rating")):
        purchased = np.flatnonzero(ratings)
        candidates = np.flatnonzero(ratings == 0)
        if not len(purchased):
            continue
        factors = vectors[purchased].T
        weights = params.alpha * ratings[purchased]
        influence = np.linalg.solve(
            regularized_gram + (factors * (weights - 1)) @ factors.T, factors * weights
        )
        scores = (vectors[candidates] @ influence.sum(axis=1)).round(2) + 0.0
        top_idx = np.argsort(-scores, kind="stable")[:n]
        terms = vectors[candidates[top_idx]] @ influence + 0.0
        # Round so that terms differing only by floating-point error tie and are ordered by product code.
        order = np.argsort(-terms.round(12), axis=1, kind="stable")
        terms = np.take_along_axis(terms, order, axis=1)
        count = len(top_idx)
        offers = (
            np.full(count, row),
            candidates[top_idx],
            np.arange(1, count + 1, dtype=np.int32),
            scores[top_idx],
        )
        reason_idx = purchased[order[:, :max_reasons]]
        explanations = (
            np.full(count, reason_idx.shape[1]),
            reason_idx.ravel(),
            terms[:, :max_reasons].ravel(),
        )
        results.append((*offers, *explanations, terms[:, max_reasons:].sum(axis=1)))
    if results:
        rows, columns, ranks, scores, lengths, reason_idx, terms, remainders = map(
            np.concatenate, zip(*results)
        )
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
        yield {
            **tile.codes(rows, columns),
            "rank": ranks,
            "prediction": scores,
            "reasons": pa.ListArray.from_arrays(offsets, codes.take(reason_idx)),
            "contributions": pa.ListArray.from_arrays(offsets, terms),
            "remainder": remainders,
        }
