"""Test model-fitting queries against a dense reference where results are exact, and by fit quality otherwise."""

import csv
import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from nextcase.plans import evaluation, offers, training
from nextcase.plans.shared_sql import HOME_CELLS, HOME_RATINGS, MARKET_RATINGS
from nextcase.plans.training import SERVICE_PARAMS
from nextcase.sources.tables import Table
from tests.helpers import (
    assert_same_rows,
    catalog_records,
    to_dense,
    dense_fit_scores,
    dense_als_iterations,
    least_squares_rows,
    root_mean_square,
    run_sql,
    collect_sorted,
)


def group_by_first_column(rows) -> dict:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return groups


def market_ratings(data_dir) -> dict:
    _, rows = run_sql(
        data_dir,
        f"WITH {MARKET_RATINGS} SELECT market, store, product, rating FROM ratings",
    )
    return {
        market: to_dense(cells) for market, cells in group_by_first_column(rows).items()
    }


def home_cells(data_dir, column="l90_ty_qty") -> np.ndarray:
    statement = f"WITH {HOME_CELLS} SELECT store, product, cell FROM cells".replace(
        "l90_ty_qty", column
    )
    return to_dense(run_sql(data_dir, statement)[1])[2]


def home_ratings(data_dir, column="l90_ty_qty"):
    statement = (
        f"WITH {HOME_RATINGS} SELECT store, product, rating FROM ratings".replace(
            "l90_ty_qty", column
        )
    )
    return to_dense(run_sql(data_dir, statement)[1])


@pytest.fixture(scope="module")
def home(medium_tables):
    return home_ratings(medium_tables)


@pytest.fixture(scope="module")
def warm_starts(awkward_tables):
    """Map each market with a saved model to its (stores, modelled products, ratings, product factors)."""
    _, rows = run_sql(
        awkward_tables,
        "SELECT mkt_cd, master_pkg_sku_cd, features FROM product_factors",
    )
    saved_factors = group_by_first_column(rows)
    inputs_by_market = {}
    for market, (stores, sold_codes, ratings) in market_ratings(awkward_tables).items():
        if market in saved_factors:
            products, vectors = zip(*saved_factors[market])
            columns = [
                (
                    ratings[:, sold_codes.index(code)]
                    if code in sold_codes
                    else np.zeros(len(stores))
                )
                for code in products
            ]
            inputs_by_market[market] = (
                stores,
                products,
                np.column_stack(columns),
                np.array(vectors),
            )
    return inputs_by_market


def elements(codes, vectors, *labels):
    return [
        (*labels, codes[row], factor, value)
        for (row, factor), value in np.ndenumerate(vectors)
    ]


def assert_good_fit(scores, ratings, max_error_ratio, min_margin):
    purchased = ratings > 0
    assert np.isfinite(scores).all()
    assert (
        not scores[~purchased.any(axis=1)].any()
        and not scores[:, ~purchased.any(axis=0)].any()
    )
    assert root_mean_square(scores - ratings) < max_error_ratio * root_mean_square(
        ratings
    )
    assert scores[purchased].mean() >= scores[~purchased].mean() + min_margin


def assert_good_vectors(rows, stores, products, ratings):
    rows_by_axis = group_by_first_column(rows)
    for axis, codes, axis_ratings in [
        ("store", stores, ratings),
        ("product", products, ratings.T),
    ]:
        assert [(code, count) for code, count, _ in rows_by_axis[axis]] == list(
            zip(codes, (axis_ratings > 0).sum(axis=1))
        )
        assert all(
            len(vector) == 10 and (count > 0 or not any(vector))
            for _, count, vector in rows_by_axis[axis]
        )
    x, y = (
        np.array([vector for *_, vector in rows_by_axis[axis]])
        for axis in ("store", "product")
    )
    if (ratings > 0).sum() >= 500:
        assert_good_fit(x @ y.T, ratings, 0.85, 0.3)


def assert_whole_score_table(rows, data_dir, stores, products, ratings):
    names = group_by_first_column(
        {row[1:3] for row in catalog_records(data_dir) if row[4] in ("S", "D")}
    )
    expected = {
        (store, code, name)
        for store in stores
        for code in products
        for (name,) in names[code] or [[None]]
    }
    assert (
        len(rows) == len(expected)
        and {(store, code, name) for store, code, _, name in rows} == expected
    )
    assert_good_fit(to_dense([row[:3] for row in rows])[2], ratings, 0.87, 0.25)


def popularity_baseline_hit_rate(purchased, relevant, n):
    """Return the hit rate on ``relevant`` pairs when offering each store its ``n`` most popular unpurchased products."""
    top_indices = np.argsort(
        np.where(purchased, 1, -purchased.sum(axis=0)), axis=1, kind="stable"
    )[:, :n]
    return np.take_along_axis(relevant, top_indices, axis=1).mean()


def assert_ranked_lists(rows, stores, n):
    offers_by_store = group_by_first_column(rows)
    assert list(offers_by_store) == stores
    for entries in offers_by_store.values():
        assert [rank for rank, *_ in entries] == list(range(1, n + 1))
        assert entries == sorted(entries, key=lambda entry: (-entry[2], entry[1]))
        assert len({product for _, product, *_ in entries}) == n


def test_fold_in_solves_every_store_in_markets_with_a_model(
    spark, awkward_tables, warm_starts
):
    expected = []
    for market, (stores, _, ratings, product_factors) in warm_starts.items():
        expected += elements(
            stores, least_squares_rows(ratings, product_factors, SERVICE_PARAMS), market
        )
    assert_same_rows(training.store_fold_in(spark, awkward_tables), expected)


def test_warm_start_matches_ten_dense_als_iterations(
    spark, awkward_tables, warm_starts
):
    expected = []
    for market, (stores, products, ratings, initial_factors) in warm_starts.items():
        *_, (x, y, _) = dense_als_iterations(ratings, initial_factors, SERVICE_PARAMS)
        expected += elements(stores, x, market, "store") + elements(
            products, y, market, "product"
        )
    assert_same_rows(training.warm_start_refit(spark, awkward_tables), expected)


def test_refit_stops_per_market_when_loss_converges(spark, awkward_tables, warm_starts):
    expected = []
    for market, (*_, ratings, initial_factors) in warm_starts.items():
        previous_loss = math.nan
        for iteration, (*_, loss) in enumerate(
            dense_als_iterations(
                ratings, initial_factors, replace(SERVICE_PARAMS, iterations=30)
            ),
            1,
        ):
            expected.append(
                (
                    market,
                    iteration,
                    loss,
                    converged := previous_loss - loss <= 0.01 * previous_loss,
                )
            )
            previous_loss = loss
            if converged:
                break
    assert (
        len(
            {
                len(loss_history)
                for loss_history in group_by_first_column(expected).values()
            }
        )
        > 1
    )
    assert_same_rows(training.refit_until_converged(spark, awkward_tables), expected)


def test_new_product_offers_match_dense_fit_on_edge_cases(spark, awkward_tables):
    stores, products, ratings = home_ratings(awkward_tables)
    scores = dense_fit_scores(products, ratings).round(2)
    expected = [
        (store, rank, products[column], store_scores[column])
        for store, store_scores, store_ratings in zip(stores, scores, ratings.round(2))
        for rank, column in enumerate(
            sorted(
                np.flatnonzero(store_ratings == 0),
                key=lambda column: -store_scores[column],
            )[:5],
            1,
        )
    ]
    assert_same_rows(
        offers.new_product_offers(spark, awkward_tables).drop("description"), expected
    )


def test_backtest_offers_match_dense_fit_top_scores_on_edge_cases(
    spark, awkward_tables
):
    stores, products, prior_ratings = home_ratings(awkward_tables, "l90_ly_qty")
    scores = dense_fit_scores(products, prior_ratings)
    current_purchases = home_cells(awkward_tables) > 0
    offers_by_store = group_by_first_column(
        collect_sorted(evaluation.year_over_year_backtest(spark, awkward_tables))
    )
    assert list(offers_by_store) == [
        store
        for store, store_ratings in zip(stores, prior_ratings)
        if store_ratings.any()
    ]
    for store, entries in offers_by_store.items():
        row = stores.index(store)
        columns = [products.index(entry[1]) for entry in entries]
        top_scores = np.sort(scores[row, prior_ratings[row] == 0])[::-1][:10]
        assert [entry[2] for entry in entries] == pytest.approx(top_scores, abs=1e-5)
        assert scores[row, columns] == pytest.approx(top_scores, abs=1e-5)
        assert (
            not prior_ratings[row, columns].any()
            and [entry[3] for entry in entries]
            == current_purchases[row, columns].tolist()
        )


def test_holdout_predictions_match_dense_fit_of_training_set_on_edge_cases(
    spark, awkward_tables
):
    stores, products, ratings = home_ratings(awkward_tables)
    rows = evaluation.holdout_predictions(spark, awkward_tables).collect()
    rows_by_cell = {
        (stores.index(row.store), products.index(row.product)): row for row in rows
    }
    assert len(rows) == len(rows_by_cell) == (ratings > 0).sum()
    for cell, row in rows_by_cell.items():
        ratings[cell] *= not row.held_out
    scores = dense_fit_scores(products, ratings)
    for cell, row in rows_by_cell.items():
        score_diffs = scores[cell[0]] - scores[cell]
        assert row.prediction == pytest.approx(scores[cell], abs=1e-5)
        assert (
            (score_diffs > 1e-5).mean() <= row.percentile < (score_diffs > -1e-5).mean()
        )


def test_single_market_job_scores_every_pair_on_edge_cases(spark, awkward_tables):
    rows = training.single_market_job(spark, awkward_tables).collect()
    assert_whole_score_table(rows, awkward_tables, *home_ratings(awkward_tables))


def test_home_market_model_fits_its_ratings(spark, medium_tables, home):
    assert_good_vectors(
        collect_sorted(training.factor_model_fit(spark, medium_tables)), *home
    )


@pytest.mark.parametrize("tables", ["awkward_tables", "medium_tables"])
def test_every_market_gets_a_model_that_fits_its_ratings(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    models = group_by_first_column(
        collect_sorted(training.market_factor_models(spark, data_dir))
    )
    markets = market_ratings(data_dir)
    assert models.keys() == markets.keys()
    for market, rows in models.items():
        assert_good_vectors(rows, *markets[market])


def test_single_market_job_publishes_accurate_scores_for_every_pair(
    spark, medium_tables, home
):
    assert_whole_score_table(
        training.single_market_job(spark, medium_tables).collect(), medium_tables, *home
    )


def test_per_market_job_publishes_accurate_scores_for_every_market(spark, small_tables):
    rows_by_market = group_by_first_column(
        training.per_market_job(spark, small_tables).collect()
    )
    markets = market_ratings(small_tables)
    assert rows_by_market.keys() == {"AL", "AK", "IL"}
    for market, rows in rows_by_market.items():
        assert_whole_score_table(rows, small_tables, *markets[market])


def test_grid_search_report_flags_candidate_with_lowest_rmse(
    spark, medium_tables, home
):
    report = sorted(training.grid_search_report(spark, medium_tables).collect())
    ratings = home[2]
    holdout_size = math.ceil(0.3 * (ratings > 0).sum())
    baseline_rmse = root_mean_square(ratings)
    param_grid = [(0, 1, 10), (1, 1, 80), (2, 100, 10), (3, 100, 80)]
    assert [row[:6] for row in report] == [
        (*row, 0.001, holdout_size, pytest.approx(baseline_rmse)) for row in param_grid
    ]
    errors = [row.rmse_ave for row in report]
    assert [row.is_best for row in report] == [error == min(errors) for error in errors]
    assert (
        errors[1] < errors[0]
        and errors[3] < errors[2]
        and min(errors) < 0.87 * baseline_rmse
    )


def test_search_scored_on_holdout_only_prefers_fewer_factors(
    spark, medium_tables, home
):
    report = sorted(training.held_out_search_report(spark, medium_tables).collect())
    positives = home[2][home[2] > 0]
    (best,) = [row for row in report if row.is_best]
    assert [row.held_out for row in report] == [math.ceil(0.3 * len(positives))] * 4
    assert (
        best.rmse_ave
        == min(row.rmse_ave for row in report)
        < root_mean_square(positives)
    )
    assert best.factors == 10


def test_search_ledger_records_thirty_distinct_repeats_and_running_rmse(
    spark, medium_tables, home
):
    rows = sorted(training.repeated_search_ledger(spark, medium_tables).collect())
    assert [row[:2] for row in rows] == [
        (repeat, math.ceil(0.3 * (home[2] > 0).sum())) for repeat in range(30)
    ]
    assert len({row.rmse for row in rows}) == 30
    running_rmse = rows[0].rmse
    for row in rows:
        running_rmse = (running_rmse + row.rmse) / 2
        assert 0 < row.rmse < 0.87 * row.zero_rmse and row.rmse_ave == pytest.approx(
            running_rmse
        )


def test_new_product_offers_exclude_purchases_and_beat_popularity_baseline(
    spark, medium_tables, home
):
    stores, products, ratings = home
    rows = collect_sorted(
        offers.new_product_offers(spark, medium_tables),
        "store",
        "rank",
        "product",
        "prediction",
    )
    assert_ranked_lists(rows, stores, 5)
    offer_indices = tuple(
        zip(
            *[
                (stores.index(store), products.index(product))
                for store, _, product, _ in rows
            ]
        )
    )
    relevant = home_cells(medium_tables, "l90_ly_qty") > 0
    assert not ratings[offer_indices].round(2).any()
    assert relevant[offer_indices].mean() >= 1.2 * popularity_baseline_hit_rate(
        ratings > 0, relevant, 5
    )


def test_backtest_adoption_rate_beats_popularity_baseline(spark, medium_tables, home):
    stores, products, _ = home
    prior_purchases = home_cells(medium_tables, "l90_ly_qty") > 0
    current_purchases = home_cells(medium_tables) > 0
    active = prior_purchases.any(axis=1)
    rows = collect_sorted(evaluation.year_over_year_backtest(spark, medium_tables))
    assert_ranked_lists(
        rows, [store for store, is_active in zip(stores, active) if is_active], 10
    )
    offer_indices = tuple(
        zip(*[(stores.index(row[0]), products.index(row[2])) for row in rows])
    )
    assert (
        not prior_purchases[offer_indices].any()
        and [row[4] for row in rows] == current_purchases[offer_indices].tolist()
    )
    assert current_purchases[
        offer_indices
    ].mean() >= 1.2 * popularity_baseline_hit_rate(
        prior_purchases[active], current_purchases[active], 10
    )


def test_held_out_purchases_rank_high_but_score_below_training_purchases(
    spark, medium_tables, home
):
    stores, products, ratings = home
    result_df = evaluation.holdout_predictions(spark, medium_tables)
    positives = [
        (stores[s], products[p], rating)
        for (s, p), rating in np.ndenumerate(ratings)
        if rating > 0
    ]
    assert_same_rows(result_df.select("store", "product", "rating"), positives)
    result_pdf = result_df.toPandas()
    holdout_pdf = result_pdf[result_pdf.held_out]
    train_pdf = result_pdf[~result_pdf.held_out]
    assert len(holdout_pdf) == math.ceil(0.3 * len(result_pdf))
    assert (
        holdout_pdf.prediction.mean() <= train_pdf.prediction.mean() - 0.02
        and holdout_pdf.percentile.mean() < 0.3
    )


def test_every_rating_scheme_ranks_held_out_purchases_better_than_chance(
    spark, medium_tables
):
    cells = home_cells(medium_tables)
    purchased = cells > 0
    store_totals = cells.sum(axis=1, keepdims=True)
    shares = cells / np.where(store_totals > 0, store_totals, np.inf)
    report = sorted(evaluation.rating_scheme_comparison(spark, medium_tables).collect())
    assert [row[:2] for row in report] == [
        (name, math.ceil(0.3 * purchased.sum())) for name in ("binary", "log", "share")
    ]
    expected_means = [1, np.log1p(cells[purchased]).mean(), shares[purchased].mean()]
    assert [row.mean_rating for row in report] == pytest.approx(expected_means)
    percentiles = [row.mean_percentile for row in report]
    assert all(
        percentile < limit for percentile, limit in zip(percentiles, [0.3, 0.3, 0.4])
    )
    assert [row.is_best for row in report] == [
        percentile == min(percentiles) for percentile in percentiles
    ]


def test_offer_explanations_list_top_contributing_purchases(
    spark, awkward_tables, warm_starts, tiny_tiles
):
    expected = []
    for market, (stores, products, ratings, vectors) in warm_starts.items():
        for store, row in zip(stores, ratings):
            weights = np.where(row > 0, 10 * row, 1)
            purchased = np.flatnonzero(row)
            normal_matrix = vectors.T * weights @ vectors + 0.1 * np.eye(
                vectors.shape[1]
            )
            contributions = vectors @ np.linalg.inv(normal_matrix) @ vectors.T * weights
            scores = contributions[:, purchased].sum(axis=1).round(2)
            ranked = sorted(
                np.flatnonzero(row == 0), key=lambda i: (-scores[i], products[i])
            )
            for rank, i in enumerate(ranked[:5] if len(purchased) else [], 1):
                order = sorted(
                    purchased,
                    key=lambda j: (-round(contributions[i, j], 10), products[j]),
                )
                explanation = (
                    [products[j] for j in order[:3]],
                    list(contributions[i, order[:3]]),
                    contributions[i, order[3:]].sum(),
                )
                expected.append(
                    (market, store, rank, products[i], scores[i], *explanation)
                )
    assert_same_rows(offers.offer_explanations(spark, awkward_tables), expected)


def test_cross_validated_model_scores_purchases_higher_in_sample_than_out_of_fold(
    spark, medium_tables, home
):
    columns = "rating", "cv_prediction", "cv_rmse", "prediction"
    rows = collect_sorted(
        training.cross_validated_model(spark, medium_tables),
        "store",
        "product",
        *columns,
    )
    ratings, cv_scores, cv_rmse, scores = np.array([row[2:] for row in rows]).T.reshape(
        4, *home[2].shape
    )
    np.testing.assert_allclose(ratings, home[2])
    np.testing.assert_allclose(cv_rmse, root_mean_square(cv_scores - ratings))
    assert_good_fit(scores, ratings, 0.87, 0.25)
    assert (scores - cv_scores)[
        ratings > 0
    ].mean() >= 0.05 and cv_rmse.max() < 0.93 * root_mean_square(ratings)
