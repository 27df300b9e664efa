"""Compare each query that can be expressed in plain SQL with its reference SQL statement."""

import pytest

from nextcase.plans import (
    catalog,
    catalog_sql,
    evaluation,
    evaluation_sql,
    intake,
    intake_sql,
    matrix,
    matrix_sql,
    offers,
    offers_sql,
    ratings,
    ratings_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.helpers import assert_same_rows, physical_plan, run_sql

STATEMENTS = {
    training.search_work_list: training_sql.SEARCH_WORK_LIST,
    training.publish_best_saved_candidate: training_sql.PUBLISH_BEST_SAVED_CANDIDATE,
    offers.score_all_pairs: offers_sql.SCORE_ALL_PAIRS,
    offers.append_market_scores: offers_sql.APPEND_MARKET_SCORES,
    offers.top_new_products: offers_sql.TOP_NEW_PRODUCTS,
    offers.store_request_offers: offers_sql.STORE_REQUEST_OFFERS,
    offers.store_comparison_report: offers_sql.STORE_COMPARISON_REPORT,
    offers.blended_model_offers: offers_sql.BLENDED_MODEL_OFFERS,
    offers.top_stores_per_product: offers_sql.TOP_STORES_PER_PRODUCT,
    offers.offer_reach: offers_sql.OFFER_REACH,
    offers.offer_table_refresh: offers_sql.OFFER_TABLE_REFRESH,
    offers.cold_start_offers: offers_sql.COLD_START_OFFERS,
    offers.similar_products: offers_sql.SIMILAR_PRODUCTS,
    intake.sales_extract_load: intake_sql.SALES_EXTRACT_LOAD,
    intake.sales_extract_audit: intake_sql.SALES_EXTRACT_AUDIT,
    intake.sales_extract_upsert: intake_sql.SALES_EXTRACT_UPSERT,
    intake.market_file_export: intake_sql.MARKET_FILE_EXPORT,
    intake.sales_validation: intake_sql.SALES_VALIDATION,
    intake.ninety_day_totals: intake_sql.NINETY_DAY_TOTALS,
    catalog.stocked_codes: catalog_sql.STOCKED_CODES,
    catalog.described_sales: catalog_sql.DESCRIBED_SALES,
    catalog.catalog_coverage: catalog_sql.CATALOG_COVERAGE,
    ratings.sorted_interactions: ratings_sql.SORTED_INTERACTIONS,
    ratings.threshold_replace: ratings_sql.THRESHOLD_REPLACE,
    ratings.winsorize_nonzero: ratings_sql.WINSORIZE_NONZERO,
    ratings.winsorize_all: ratings_sql.WINSORIZE_ALL,
    ratings.rating_binary: ratings_sql.RATING_BINARY,
    ratings.rating_log: ratings_sql.RATING_LOG,
    ratings.rating_store_share: ratings_sql.RATING_STORE_SHARE,
    ratings.market_ratings: ratings_sql.TRAINING_RATINGS,
    ratings.market_clamp_bounds: ratings_sql.MARKET_CLAMP_BOUNDS,
    ratings.transformation_history: ratings_sql.TRANSFORMATION_HISTORY,
    matrix.key_dictionaries: matrix_sql.KEY_DICTIONARIES,
    matrix.sparse_rating_matrix: matrix_sql.SPARSE_RATING_MATRIX,
    matrix.decoded_rating_matrix: matrix_sql.DECODED_RATING_MATRIX,
    matrix.rating_sheet_round_trip: matrix_sql.RATING_SHEET_ROUND_TRIP,
    matrix.confidence_matrix: matrix_sql.CONFIDENCE_MATRIX,
    matrix.store_index_lookup: matrix_sql.STORE_INDEX_LOOKUP,
    matrix.matrix_profile: matrix_sql.MATRIX_PROFILE,
    matrix.repeated_pair_report: matrix_sql.REPEATED_PAIR_REPORT,
    evaluation.rmse_observed_cells: evaluation_sql.RMSE_OBSERVED_CELLS,
    evaluation.rmse_full_grid: evaluation_sql.RMSE_FULL_GRID,
    evaluation.saved_search_errors: evaluation_sql.SAVED_SEARCH_ERRORS,
    evaluation.model_coverage: evaluation_sql.MODEL_COVERAGE,
    evaluation.offer_uptake: evaluation_sql.OFFER_UPTAKE,
    evaluation.later_purchase_ranks: evaluation_sql.LATER_PURCHASE_RANKS,
    streams.stream_rolling_totals: streams_sql.ROLLING_TOTALS,
    streams.stream_store_ratings: streams_sql.STORE_RATINGS,
    streams.stream_new_placements: streams_sql.NEW_PLACEMENTS,
    streams.stream_request_offers: streams_sql.REQUEST_ANSWERS,
    streams.stream_extract_ingest: streams_sql.LATEST_RESTATEMENTS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", STATEMENTS, ids=lambda query: query.__name__
)


def check(spark, query, data_dir):
    result = query(spark, data_dir)
    columns, expected = run_sql(data_dir, STATEMENTS[query])
    assert expected
    assert result.columns == columns
    assert_same_rows(result, expected)
    plan = physical_plan(result)
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, small_tables, query):
    check(spark, query, small_tables)


@parametrize_queries
def test_matches_sql_on_edge_case_rows_across_many_tiles(
    spark, awkward_tables, tiny_tiles, query
):
    check(spark, query, awkward_tables)


@parametrize_queries
def test_matches_sql_on_edge_case_tables(spark, odd_tables, query):
    check(spark, query, odd_tables)
