"""Tests for per-task aggregation across tiles during an ALS sweep."""

import numpy as np

from nextcase.functions.least_squares import solve_normal_equations
from nextcase.limits import TILE_RATINGS
from nextcase.operators.als import tag_single_fit
from nextcase.operators.parameters import Fit, Params
from nextcase.operators.training_matrix import TrainingMatrix
from tests.helpers import (
    make_cells_df,
    dense_als_iterations,
    collect_matrix,
    physical_plan,
    random_ratings,
    override_settings,
    collect_sorted,
    make_vectors_df,
)

PARAMS = Params(alpha=5, factors=4, regularization=0.1)
RATINGS = random_ratings(30, 14)
INITIAL_FACTORS = np.random.default_rng(1).normal(size=(14, 4))


def test_task_solves_and_aggregates_tiles_in_one_python_worker_and_resets_state_between_runs(
    spark,
):
    _, product_factors, _ = next(dense_als_iterations(RATINGS, INITIAL_FACTORS, PARAMS))
    with override_settings(spark, {TILE_RATINGS: 50}), TrainingMatrix(
        make_cells_df(spark, RATINGS), concurrent_fits=4
    ) as matrix:
        updated_factors = matrix.sweep(
            tag_single_fit(make_vectors_df(spark, "product", INITIAL_FACTORS)),
            [Fit(PARAMS)],
        )
        assert matrix._tiling.most_blocks["store"] > 1
        assert (
            physical_plan(updated_factors)
            .split("InMemoryTableScan")[0]
            .count("InArrow")
            == 1
        )
        for _ in range(2):
            np.testing.assert_allclose(
                collect_matrix(updated_factors, "product"), product_factors, atol=1e-10
            )


def test_task_emits_partial_sums_when_tile_has_no_stores(spark):
    store_factors, product_factors, _ = next(
        dense_als_iterations(RATINGS, INITIAL_FACTORS, PARAMS)
    )
    with override_settings(spark, {TILE_RATINGS: 2}), TrainingMatrix(
        make_cells_df(spark, RATINGS)
    ) as matrix:
        equations = matrix.product_equations(
            tag_single_fit(make_vectors_df(spark, "store", store_factors)),
            [Fit(PARAMS)],
        )
        terms = np.array(
            [terms for _, terms in collect_sorted(equations, "product", "terms")]
        )
    assert matrix._tiling.most_blocks["store"] > len(store_factors)
    np.testing.assert_allclose(
        solve_normal_equations(terms, PARAMS.regularization)[0],
        product_factors,
        atol=1e-10,
    )
