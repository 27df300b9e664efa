"""Test scores, offers, error metrics and model blends against dense matrix reference results."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from nextcase.functions.arrays import top_k_per_row, count_below
from nextcase.limits import TILE_PRODUCTS
from nextcase.operators.catalog import with_all_descriptions, with_one_description
from nextcase.operators.evaluation import grid_rmse, percentile_ranks, rmse
from nextcase.operators.matrix import UnknownStoreError
from nextcase.operators.model import FactorModel
from nextcase.operators.offers import (
    compare_with_actual,
    filter_purchases,
    store_report,
    top_products,
)
from nextcase.operators.scoring import map_tiles
from tests.helpers import (
    assert_same_rows,
    make_cells_df,
    make_code,
    make_df,
    make_model,
    physical_plan,
    random_ratings,
    root_mean_square,
    override_settings,
    collect_sorted,
)

tied_scores = arrays(
    float,
    array_shapes(min_dims=2, max_dims=2, max_side=70),
    elements=st.sampled_from([-np.inf, 0, 1, 2]),
)


@examples(deadline=None, derandomize=True, database=None)
@given(tied_scores, st.randoms())
def test_top_k_per_row_matches_stable_sort(scores, rng):
    k_per_row = np.array([rng.choice([-1, 0, 1, 5, 60, 500]) for _ in scores])
    expected = [
        (row, column, rank)
        for row, row_scores in enumerate(scores)
        for rank, column in enumerate(
            sorted(np.flatnonzero(row_scores > -np.inf), key=lambda c: -row_scores[c]),
            1,
        )
        if rank <= k_per_row[row]
    ]
    assert list(zip(*top_k_per_row(scores, k_per_row))) == expected


@examples(deadline=None, derandomize=True, database=None)
@given(tied_scores, st.sampled_from([-1, 0, 0.5, 2, 3]))
def test_count_below_matches_numpy_on_sorted_rows(scores, threshold):
    result = count_below(
        np.sort(scores), np.arange(len(scores)), np.full(len(scores), threshold)
    )
    assert result.tolist() == (scores < threshold).sum(axis=1).tolist()


@pytest.mark.parametrize(
    ("predicted", "expected"), [([1, 2, 3], 0), ([2, 10, 4], 4.69042)]
)
def test_rmse_of_two_columns(spark, predicted, expected):
    df = make_df(spark, "rating double, prediction double", zip([1, 2, 3], predicted))
    assert rmse(df).first()["rmse"] == pytest.approx(expected, abs=5e-6)


def test_grid_rmse_matches_dense_reference(spark, tiny_tiles):
    rng = np.random.default_rng(0)
    ratings = random_ratings(30, 15)
    store_factors = rng.normal(size=(34, 3))
    product_factors = rng.normal(size=(12, 3))
    scores = np.pad(store_factors[:30] @ product_factors.T, [(0, 0), (0, 3)])
    result = grid_rmse(
        make_model(spark, store_factors, product_factors), make_cells_df(spark, ratings)
    )
    assert_same_rows(
        result, [(450, root_mean_square(scores - ratings), root_mean_square(ratings))]
    )


def test_percentile_ranks_average_ties_and_skip_excluded_products(spark):
    model = make_model(
        spark, np.array([[1.0], [0.0]]), np.array([[9.0], [3.0], [2.0], [2.0], [1.0]])
    )
    cells = [
        (make_code(0), make_code(0), False),
        (make_code(0), make_code(2), True),
        (make_code(1), make_code(4), True),
        (make_code(1), "new", True),
    ]
    result = percentile_ranks(
        model, make_df(spark, "store string, product string, wanted boolean", cells)
    )
    assert collect_sorted(result) == [
        (make_code(0), make_code(2), 2, 1.5 / 4),
        (make_code(1), make_code(4), 0, 2 / 5),
    ]


def test_purchases_exclude_ratings_rounded_to_zero_but_include_returns(spark):
    model = make_model(
        spark, np.array([[1.0]]), np.array([[0.501], [0.9], [0.8], [0.504]])
    )
    ratings = make_cells_df(spark, np.array([[0.004, 0.01, -2]]))
    assert collect_sorted(top_products(model, filter_purchases(ratings))) == [
        (make_code(0), 1, make_code(0), 0.5),
        (make_code(0), 2, make_code(3), 0.5),
    ]
    unrounded = top_products(
        model, filter_purchases(ratings, decimals=None), decimals=None
    )
    assert collect_sorted(unrounded) == [(make_code(0), 1, make_code(3), 0.504)]


def test_store_report_returns_offers_and_comparison(spark):
    model = make_model(
        spark, np.array([[5.0], [1.0]]), np.array([[0.314], [0.9], [0.8]])
    )
    ratings = make_cells_df(spark, np.array([[1, 0, 0], [0, 1.234, 0]]))
    catalog = make_df(
        spark,
        "product string, description string",
        [(make_code(0), "Cider"), (make_code(1), "Stout")],
    )
    report = store_report(model, ratings, catalog, make_code(1), n=5)
    assert (report.scores, report.products, report.descriptions) == (
        [0.8, 0.31],
        [make_code(2), make_code(0)],
        [None, "Cider"],
    )
    assert [tuple(row) for row in report.comparison.collect()] == [
        (make_code(1), "Stout", 1.23, 0.9),
        (make_code(2), None, 0, 0.8),
        (make_code(0), "Cider", 0, 0.31),
    ]
    with pytest.raises(UnknownStoreError):
        store_report(model, ratings, catalog, "nobody", n=5)


def test_large_market_is_partitioned_into_bounded_tiles(spark, tiny_tiles):
    def make_factors_df(axis, market_sizes):
        rows = [
            (market, make_code(i), [1.0])
            for market, size in market_sizes.items()
            for i in range(size)
        ]
        return make_df(
            spark, f"market string, {axis} string, features array<double>", rows
        )

    def emit_tile_shape(tile):
        yield {
            "stores": np.array([len(tile.stores)]),
            "products": np.array([len(tile.products)]),
        }

    factor_dfs = make_factors_df("store", {"big": 80, "small": 2}), make_factors_df(
        "product", {"big": 12, "small": 3}
    )
    tiles = collect_sorted(
        map_tiles(
            FactorModel(*factor_dfs, ("market",)),
            emit_tile_shape,
            "stores long, products long",
        )
    )
    assert tiles[-1] == ("small", 2, 3)
    assert (
        sum(num_stores * num_products for _, num_stores, num_products in tiles[:-1])
        == 80 * 12
    )
    assert (
        max(num_stores for _, num_stores, _ in tiles) < 20
        and max(num_products for *_, num_products in tiles) < 12
    )


def test_description_join_fans_out_unless_one_description_is_requested(spark):
    catalog = make_df(
        spark,
        "product string, description string",
        [("1", "b"), ("1", "a"), ("1", "a"), (None, "x")],
    )
    df = make_df(spark, "product string", [("1",), ("2",), (None,)])
    assert collect_sorted(with_all_descriptions(df, catalog)) == [
        (None, None),
        ("1", "a"),
        ("1", "b"),
        ("2", None),
    ]
    assert collect_sorted(with_one_description(df, catalog)) == [
        (None, None),
        ("1", "a"),
        ("2", None),
    ]


@pytest.mark.parametrize("tile_products", [100, 4])
def test_comparison_flags_offers_and_uses_window_only_when_products_span_tiles(
    spark, tile_products
):
    rng = np.random.default_rng(0)
    ratings = random_ratings(6, 9)
    top_n = [2, 3, None, -1, 100, 1]
    store_factors = rng.integers(3, size=(6, 2)) * 1.0
    product_factors = rng.integers(3, size=(9, 2)) * 1.0
    model = make_model(spark, store_factors, product_factors)
    requests = make_df(
        spark,
        "store string, top_n int",
        [(make_code(store), n) for store, n in enumerate(top_n)],
    )
    model = FactorModel(model.stores.join(requests, "store"), model.products)
    with override_settings(spark, {TILE_PRODUCTS: tile_products}):
        report = compare_with_actual(
            model, make_cells_df(spark, ratings), offers="top_n"
        )
    assert ("Window" in physical_plan(report)) == (tile_products < 9)
    expected = []
    for store, ranked_products in enumerate(
        np.argsort(-store_factors @ product_factors.T, axis=1, kind="stable")
    ):
        offers = [
            product for product in ranked_products if not ratings[store, product]
        ][: max(top_n[store] or 0, 0)]
        expected += [
            (make_code(store), rank, make_code(p), p in offers)
            for rank, p in enumerate(ranked_products, 1)
        ]
    assert collect_sorted(report, "store", "rank", "product", "offered") == expected
