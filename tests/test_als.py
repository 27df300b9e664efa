"""Test the tiled ALS solver against a dense least-squares reference over all store-product pairs."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import array, col, desc, lit, spark_partition_id, when

from nextcase.limits import STRIP_RATINGS, TILE_PRODUCTS, TILE_RATINGS
from nextcase.operators.als import tag_single_fit, fit_model, fold_in, refit
from nextcase.operators.offers import filter_purchases, top_products
from nextcase.operators.parameters import Fit, Params
from nextcase.operators.training_matrix import TrainingMatrix
from tests.helpers import (
    make_cells_df,
    make_code,
    dense_fit_scores,
    dense_als_iterations,
    make_df,
    least_squares_rows,
    collect_matrix,
    physical_plan,
    random_ratings,
    compute_score_matrix,
    override_settings,
    collect_sorted,
    make_vectors_df,
    watch,
)

PARAMS = Params(alpha=5, factors=4, regularization=0.1, iterations=2)
RATINGS = random_ratings(60, 14)
INITIAL_FACTORS = np.random.default_rng(1).normal(size=(14, 4))

TILINGS = {
    "one tile": {},
    "store blocks": {TILE_RATINGS: 100},
    "tree of sums with empty blocks": {
        TILE_RATINGS: 1,
        "spark.sql.shuffle.partitions": 40,
    },
    "store and product blocks": {TILE_RATINGS: 3000, TILE_PRODUCTS: 4},
    "strips of one tile, some empty": {STRIP_RATINGS: 5},
    "strips of store and product blocks": {
        TILE_RATINGS: 3000,
        TILE_PRODUCTS: 4,
        STRIP_RATINGS: 30,
    },
}


def make_initial_vectors(spark):
    return make_vectors_df(spark, "product", INITIAL_FACTORS)


@pytest.fixture(params=TILINGS)
def any_tiling(spark, request):
    with override_settings(spark, TILINGS[request.param]):
        yield


def test_sweep_matches_dense_als_for_any_tiling(spark, any_tiling):
    expected_stores, expected_products, expected_loss = next(
        dense_als_iterations(RATINGS, INITIAL_FACTORS, PARAMS)
    )
    initial_df = tag_single_fit(make_initial_vectors(spark))
    fits = [Fit(PARAMS)]
    with TrainingMatrix(make_cells_df(spark, RATINGS)) as matrix:
        np.testing.assert_allclose(
            collect_matrix(matrix.solve_stores(initial_df, fits), "store"),
            expected_stores,
            atol=1e-10,
        )
        rows = collect_sorted(
            matrix.sweep(initial_df, fits), "product", "features", "loss"
        )
    np.testing.assert_allclose([row[1] for row in rows], expected_products, atol=1e-10)
    assert sum(row[2] for row in rows) == pytest.approx(expected_loss, rel=1e-10)


@pytest.mark.parametrize("tiling", ["one tile", "store blocks"])
def test_refit_returns_store_and_product_factors_from_last_iteration(spark, tiling):
    params = replace(PARAMS, iterations=7)
    *_, (expected_stores, expected_products, _) = dense_als_iterations(
        RATINGS, INITIAL_FACTORS, params
    )
    with override_settings(spark, TILINGS[tiling]):
        model = refit(
            make_cells_df(spark, RATINGS), make_initial_vectors(spark), params
        )
    np.testing.assert_allclose(
        collect_matrix(model.stores, "store"), expected_stores, atol=1e-9
    )
    np.testing.assert_allclose(
        collect_matrix(model.products, "product"), expected_products, atol=1e-9
    )


@pytest.mark.parametrize("tiling", ["one tile", "store blocks"])
def test_packing_tiles_into_small_strips_does_not_change_fit(spark, tiling):
    fits = [Fit(PARAMS)]
    with override_settings(
        spark, {**TILINGS[tiling], STRIP_RATINGS: 15}
    ), TrainingMatrix(make_cells_df(spark, RATINGS)) as matrix:
        strip_sizes = [len(row.stores) for row in matrix._tiles.collect()]
        products_df = matrix.fit_products(fits, seed=0)
        scores = (
            collect_matrix(matrix.solve_stores(products_df, fits), "store")
            @ collect_matrix(products_df, "product").T
        )
        squared_error_delta = matrix.squared_errors(products_df, fits).first()["added"]
    assert sum(strip_sizes) == 60 and max(strip_sizes) <= 10
    np.testing.assert_allclose(
        scores,
        dense_fit_scores([make_code(n) for n in range(14)], RATINGS, PARAMS),
        atol=1e-8,
    )
    assert squared_error_delta == pytest.approx(
        ((scores - RATINGS) ** 2).sum() - (RATINGS**2).sum()
    )


def test_fold_in_ignores_products_without_factors(spark):
    stores_df = fold_in(
        make_cells_df(spark, RATINGS),
        make_vectors_df(spark, "product", INITIAL_FACTORS[:9]),
        PARAMS,
    )
    np.testing.assert_allclose(
        collect_matrix(stores_df, "store"),
        least_squares_rows(RATINGS[:, :9], INITIAL_FACTORS[:9], PARAMS),
        atol=1e-10,
    )


def test_sweep_does_not_reshuffle_ratings(spark):
    with override_settings(spark, TILINGS["store blocks"]), TrainingMatrix(
        make_cells_df(spark, RATINGS)
    ) as matrix:
        plan = physical_plan(
            matrix.sweep(tag_single_fit(make_initial_vectors(spark)), [Fit(PARAMS)])
        )
    assert (
        "InMemoryTableScan" in plan.split("FlatMapCoGroupsInArrow")[1].splitlines()[1]
    )


def test_task_emits_one_partial_sum_per_product_and_fit_regardless_of_tile_count(spark):
    with override_settings(spark, {TILE_RATINGS: 12}), TrainingMatrix(
        make_cells_df(spark, RATINGS)
    ) as matrix:
        with watch(TrainingMatrix, "_add_up") as aggregate_calls:
            matrix.sweep(tag_single_fit(make_initial_vectors(spark)), [Fit(PARAMS)])
        partial_sum_keys = collect_sorted(
            aggregate_calls[0][2].select(
                spark_partition_id().alias("task"), "fit", "product"
            )
        )
    assert (
        matrix._tiling.most_blocks["store"] > 24
        and len(partial_sum_keys) == len(set(partial_sum_keys)) == 4 * 14
    )


def test_normal_equations_are_not_shuffled_with_enough_fits_to_partition_by_fit(spark):
    fits = [Fit(replace(PARAMS, alpha=alpha), 0) for alpha in (1, 2, 3, 4, 5)]
    with override_settings(spark, TILINGS["store blocks"]), TrainingMatrix(
        make_cells_df(spark, RATINGS), (), None, 5
    ) as matrix:
        with watch(TrainingMatrix, "_add_up") as aggregate_calls:
            products_df = matrix.fit_products(fits, seed=0)
    assert matrix._tiling.most_blocks["store"] == 4 and aggregate_calls == []
    for fit_id, fit in enumerate(fits):
        vectors = collect_matrix(products_df.where(col("fit") == fit_id), "product")
        expected = dense_fit_scores(
            [make_code(product) for product in range(14)], RATINGS, fit.params
        )
        np.testing.assert_allclose(
            least_squares_rows(RATINGS, vectors, fit.params) @ vectors.T,
            expected,
            atol=1e-8,
        )


def test_tiles_are_recomputed_identically_after_cache_eviction(spark):
    *_, (_, expected, _) = dense_als_iterations(RATINGS, INITIAL_FACTORS, PARAMS)
    fits = [Fit(PARAMS)]
    with override_settings(spark, TILINGS["store blocks"]), TrainingMatrix(
        make_cells_df(spark, RATINGS)
    ) as matrix:
        products_df = matrix.sweeps(
            tag_single_fit(make_initial_vectors(spark)), fits, 1
        )
        spark.catalog.clearCache()
        np.testing.assert_allclose(
            collect_matrix(matrix.sweep(products_df, fits), "product"),
            expected,
            atol=1e-10,
        )


def test_model_depends_on_seed_but_not_row_order_or_tiling(spark):
    cells_df = make_cells_df(spark, RATINGS)
    scores = compute_score_matrix(fit_model(cells_df, PARAMS, seed=3))
    assert (
        compute_score_matrix(
            fit_model(cells_df.orderBy(desc("rating")).repartition(3), PARAMS, seed=3)
        )
        == scores
    ).all()
    for tiling in ("store blocks", "store and product blocks"):
        with override_settings(spark, TILINGS[tiling]):
            np.testing.assert_allclose(
                compute_score_matrix(fit_model(cells_df, PARAMS, seed=3)),
                scores,
                atol=1e-6,
            )
    assert not np.allclose(
        compute_score_matrix(fit_model(cells_df, PARAMS, seed=4)), scores
    )
    assert not scores[0].any() and not scores[:, 0].any()


def test_groups_of_any_size_are_fitted_independently(spark):
    matrices = {"large": RATINGS, "tiny": np.array([[2.0]]), "idle": np.zeros((2, 3))}
    large_df, tiny_df, idle_df = (
        make_cells_df(spark, m).withColumn("market", lit(name))
        for name, m in matrices.items()
    )
    with override_settings(spark, TILINGS["store blocks"]):
        grouped_model = fit_model(
            large_df.union(tiny_df).union(idle_df), PARAMS, ["market"]
        )
    for name, matrix in matrices.items():
        expected = compute_score_matrix(fit_model(make_cells_df(spark, matrix), PARAMS))
        assert expected.shape == matrix.shape
        np.testing.assert_allclose(
            compute_score_matrix(grouped_model.only(market=name)), expected, atol=1e-6
        )


def test_multi_iteration_refit_matches_dense_als_without_broadcast(spark, no_broadcast):
    params = replace(PARAMS, iterations=6)
    *_, (_, expected_products, _) = dense_als_iterations(
        RATINGS, INITIAL_FACTORS, params
    )
    input_dfs = (
        df.withColumn("market", lit("IL"))
        for df in (make_cells_df(spark, RATINGS), make_initial_vectors(spark))
    )
    with override_settings(spark, TILINGS["store blocks"]):
        model = refit(*input_dfs, params, ["market"])
    np.testing.assert_allclose(
        collect_matrix(model.products, "product"), expected_products, atol=1e-9
    )


def test_fits_with_different_params_share_matrix_without_holdout_leakage(spark):
    is_held_out = (col("product") == make_code(3)) | (col("store") == make_code(5))
    cells_df = make_cells_df(spark, RATINGS).withColumn(
        "held_out_in", when(is_held_out, array(lit(1))).otherwise(array())
    )
    fits = [
        Fit(PARAMS, 0),
        Fit(replace(PARAMS, factors=20, iterations=1), 1),
        Fit(PARAMS, 2),
    ]
    with override_settings(spark, TILINGS["store blocks"]), TrainingMatrix(
        cells_df, concurrent_fits=3
    ) as matrix:
        products_df = matrix.fit_products(fits, seed=0)
        store_rows = matrix.solve_stores(products_df, fits).collect()
        errors = {
            row.fit: row for row in matrix.squared_errors(products_df, fits).collect()
        }
    for fit_id, fit in enumerate(fits):
        train = RATINGS.copy()
        if fit.repeat_no == 1:
            train[5], train[:, 3] = 0, 0
        y = collect_matrix(products_df.where(col("fit") == fit_id), "product")
        x = np.array([row.features for row in sorted(store_rows) if row.fit == fit_id])
        assert y.shape == (14, fit.params.factors) and y[3].any() == (
            fit.repeat_no != 1
        )
        np.testing.assert_allclose(
            x, least_squares_rows(train, y, fit.params), atol=1e-9
        )
        squared_errors = (x @ y.T - RATINGS) ** 2
        expected = (
            squared_errors.sum() - (RATINGS**2).sum(),
            (train != RATINGS).sum(),
            squared_errors[train != RATINGS].sum(),
        )
        assert tuple(errors[fit_id])[1:] == pytest.approx(expected)


def test_recovers_synthetic_block_structure_with_numeric_codes(spark):
    missing_product_by_store = {
        store: store % 2 * 6 + store // 2 % 6 for store in range(24)
    }
    rows = [
        (s, p, 1.0)
        for s in range(24)
        for p in range(12)
        if p // 6 == s % 2 and p != missing_product_by_store[s]
    ]
    cells_df = make_df(spark, "store long, product int, rating double", rows)
    offers_df = top_products(
        fit_model(cells_df, Params(alpha=10, factors=2)),
        filter_purchases(cells_df),
        n=1,
    )
    assert (
        dict(collect_sorted(offers_df, "store", "product")) == missing_product_by_store
    )


@pytest.mark.parametrize(
    "options",
    [{"alpha": 0}, {"factors": 2.5}, {"regularization": -1}, {"iterations": 0}],
)
def test_rejects_invalid_params(options):
    with pytest.raises(ValueError, match="must be a positive"):
        Params(**options)
