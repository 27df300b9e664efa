"""Implicit-feedback matrix factorization by alternating least squares.

The loss is ``Σ w·(p - score)²`` over all stores and products, plus ``regularization`` times the sum of
squared vector elements. Positive ratings have ``p = 1`` and ``w = alpha·rating``; all other pairs
have ``p = 0`` and ``w = 1``. A *sweep* (one ALS iteration) minimises it exactly over the store vectors
and then over the product vectors; `TrainingMatrix` implements this on Spark.

MLlib's ALS is not used because it minimises a differently weighted loss, can't warm-start from saved
vectors, fits one model per run, and gathers all buyers of a product in one task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from nextcase.functions.arrays import (
    build_keyed_batch,
    find_indices,
    to_matrix,
    to_vectors,
)
from nextcase.functions.least_squares import solve_normal_equations
from nextcase.operators.model import FactorModel
from nextcase.operators.parameters import Fit, Params
from nextcase.operators.tiling import keyed_schema
from nextcase.operators.training_matrix import TrainingMatrix
from nextcase.session import cut_lineage

# Number of hash buckets into which `update_products` splits each group's products.
_PRODUCT_SLICES = 32


def fit_model(
    ratings: DataFrame, params: Params = Params(), by: Sequence[str] = (), seed: int = 0
) -> FactorModel:
    """Fit one model per group. Stores and products without a positive rating get zero vectors.

    ``ratings`` has one row per store-product pair in each group. It is read twice, so materialize it
    first if it is expensive to compute.
    """
    fits = [Fit(params)]
    with TrainingMatrix(ratings, by) as matrix:
        products = matrix.fit_products(fits, seed)
        stores = cut_lineage(
            to_single_precision(matrix.solve_stores(products, fits)).drop("fit")
        )
    return FactorModel(stores, to_single_precision(products).drop("fit"), tuple(by))


def fold_in(
    ratings: DataFrame, products: DataFrame, params: Params, by: Sequence[str] = ()
) -> DataFrame:
    """Solve for the optimal vector of each store in ``ratings``, holding the ``products`` vectors fixed."""
    with TrainingMatrix(ratings, by, products) as matrix:
        return cut_lineage(
            matrix.solve_stores(tag_single_fit(products), [Fit(params)]).drop("fit")
        )


def refit(
    ratings: DataFrame, products: DataFrame, params: Params, by: Sequence[str] = ()
) -> FactorModel:
    """Run ``params.iterations`` sweeps, stores first, warm-starting from the given ``products`` vectors."""
    fits = [Fit(params)]
    with TrainingMatrix(ratings, by, products) as matrix:
        previous_products = matrix.sweeps(
            tag_single_fit(products), fits, params.iterations - 1
        )
        stores, products = matrix.solve_stores(previous_products, fits), matrix.sweep(
            previous_products, fits
        )
        return FactorModel(
            stores.drop("fit"), products.drop("fit", "loss"), tuple(by)
        ).stored()


def update_products(
    partial_terms: DataFrame, regularization: float, by: Sequence[str] = ()
) -> DataFrame:
    """Sum each product's few rows of normal-equation ``terms``, weighted by ``sign``, and solve for ``features``.

    Products in a group with no terms keep their existing ``features``.
    """

    def solve_bucket(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        if table["terms"].null_count == len(table):
            return table.select([*by, "product", "terms", "features"])
        table = table.filter(table["terms"].is_valid()).sort_by("product")
        product_ids = pc.unique(table["product"])
        product_starts = np.searchsorted(
            find_indices(table["product"], product_ids), np.arange(len(product_ids))
        )
        terms = np.add.reduceat(
            to_matrix(table["terms"]) * table["sign"].to_numpy()[:, None],
            product_starts,
        )
        vectors, _ = solve_normal_equations(terms, regularization)
        result_columns = {
            "product": product_ids,
            "terms": to_vectors(terms),
            "features": to_vectors(vectors),
        }
        return pa.table(build_keyed_batch(dict(zip(by, key)), result_columns))

    schema = keyed_schema(
        partial_terms, (*by, "product"), "terms array<double>, features array<double>"
    )
    bucketed_df = partial_terms.withColumn(
        "slice", pmod(xxhash64("product"), lit(_PRODUCT_SLICES))
    )
    return bucketed_df.groupBy(*by, "slice").applyInArrow(solve_bucket, schema)


def tag_single_fit(vectors: DataFrame) -> DataFrame:
    """Add ``fit`` = 0 to ``vectors`` for a `TrainingMatrix` call with a single `Fit`."""
    return vectors.withColumn("fit", lit(0))


def to_single_precision(vectors: DataFrame) -> DataFrame:
    """Cast ``features`` to floats. Training uses doubles, but floats suffice for scoring and take half the space."""
    return vectors.withColumn("features", col("features").cast("array<float>"))
