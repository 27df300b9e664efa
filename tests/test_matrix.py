from functools import reduce

import pytest
from pyspark.sql.functions import col, floor

from nextcase.limits import ROWS_PER_TASK
from nextcase.operators.matrix import (
    DuplicatePairError,
    UnknownStoreError,
    estimate_cardinality,
    rating_matrix,
    find_duplicate_pairs,
    get_store_index,
)
from nextcase.operators.ratings import MARKET
from nextcase.operators.sheet import from_sheet, to_sheet, write_sheet
from nextcase.plans.matrix import approx_matrix_size
from tests.helpers import (
    assert_same_rows,
    make_df,
    physical_plan,
    make_ratings_df,
    run_sql,
    override_settings,
    collect_sorted,
)

UNSORTED_SALES = [
    ("B1234", "5678", 30),
    ("A1234", "1234", 10),
    ("B1234", "9012", 50),
    ("A1234", "5678", 20),
    ("B1234", "1234", 40),
]


def test_to_sheet_sorts_product_columns_and_zero_fills_missing_pairs(spark):
    sheet_df = to_sheet(make_ratings_df(spark, UNSORTED_SALES))
    assert sheet_df.columns == ["store", "product_1234", "product_5678", "product_9012"]
    assert collect_sorted(sheet_df) == [("A1234", 10, 20, 0), ("B1234", 40, 30, 50)]
    assert collect_sorted(from_sheet(sheet_df)) == sorted(
        [*UNSORTED_SALES, ("A1234", "9012", 0)]
    )


def test_sheet_exceeding_spreadsheet_column_limit_round_trips(spark, tmp_path):
    rows = [("AB"[i % 2], f"{i:05d}", i + 1.0) for i in range(16_400)]
    column_chunks = write_sheet(make_ratings_df(spark, rows), str(tmp_path / "sheet"))
    assert [name for chunk_df in column_chunks for name in chunk_df.columns[1:]] == [
        f"product_{code}" for _, code, _ in rows
    ]
    zero_filled_rows = [
        ("B" if store == "A" else "A", code, 0) for store, code, _ in rows
    ]
    assert_same_rows(
        reduce(lambda acc, df: acc.union(df), map(from_sheet, column_chunks)),
        rows + zero_filled_rows,
    )


def test_from_sheet_unpivots_unprefixed_column_names(spark):
    sheet_df = make_df(
        spark, "store string, `0012` int, `1.5 l` double", [("A", 1, 0.5)]
    )
    assert collect_sorted(from_sheet(sheet_df, "prediction")) == [
        ("A", "0012", 1),
        ("A", "1.5 l", 0.5),
    ]


def test_matrix_indices_follow_code_order_and_decode_to_original_codes(spark):
    rows_without_entries = [("AA", "1234", 0), ("AA", "5678", None), (None, "0", 1)]
    matrix = rating_matrix(
        make_ratings_df(spark, UNSORTED_SALES + rows_without_entries)
    )
    assert collect_sorted(matrix.with_shape()) == [
        (0, 0, 10, 3, 3),
        (0, 1, 20, 3, 3),
        (2, 0, 40, 3, 3),
        (2, 1, 30, 3, 3),
        (2, 2, 50, 3, 3),
    ]
    assert collect_sorted(
        matrix.decode(matrix.entries), "store", "product", "rating"
    ) == sorted(UNSORTED_SALES)
    assert get_store_index(matrix.stores, "B1234") == 2
    with pytest.raises(UnknownStoreError):
        get_store_index(matrix.stores, "b1234")


def test_numeric_codes_keep_their_type_and_order(spark):
    cells_df = make_df(
        spark,
        "store long, product int, rating double",
        [(2**40, 100, 1.0), (99, 99, 2.0)],
    )
    matrix = rating_matrix(cells_df)
    assert collect_sorted(matrix.stores) == [(99, 0), (2**40, 1)]
    assert collect_sorted(matrix.confidence(alpha=10)) == [(0, 0, 20), (1, 1, 10)]


def test_duplicate_pairs_are_rejected_or_summed(spark):
    ratings_df = make_ratings_df(spark, [("A", "1", 2), ("A", "1", 3)])
    for build_fn in (rating_matrix, to_sheet):
        with pytest.raises(DuplicatePairError):
            build_fn(ratings_df)
    assert collect_sorted(rating_matrix(ratings_df, repeated="sum").entries) == [
        (0, 0, 5)
    ]


def test_rejects_only_markets_with_duplicate_pairs(spark):
    rows = [
        ("IL", "A", "1", 2.0),
        ("IL", "A", "1", 2.0),
        ("AL", "A", "1", 2.0),
        ("AK", "A", "1", 2.0),
    ]
    ratings_df = make_df(
        spark, "market string, store string, product string, rating double", rows
    )
    with pytest.raises(DuplicatePairError, match="IL"):
        rating_matrix(ratings_df, MARKET)
    assert (
        rating_matrix(ratings_df.where("market <> 'IL'"), MARKET).entries.count() == 2
    )


def test_cardinality_estimates_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    df = spark.range(120_000).select(
        (col("id") % 2).alias("market"),
        floor(col("id") / 2).alias("store"),
        (col("id") % 50).alias("product"),
    )
    columns = ("market", "stores", "products", "pairs")
    estimates = collect_sorted(estimate_cardinality(df, MARKET), *columns)
    assert [market for market, *_ in estimates] == [None, 0, 1]
    exact_counts = [(60_000, 50, 120_000), (60_000, 25, 60_000), (60_000, 25, 60_000)]
    assert [row[1:] for row in estimates] == [
        pytest.approx(row, rel=0.05) for row in exact_counts
    ]
    duplicated_df = df.unionByName(df.where("store % 3 = 0")).repartition(7)
    assert (
        collect_sorted(estimate_cardinality(duplicated_df, MARKET), *columns)
        == estimates
    )


def test_cardinality_estimates_are_exact_for_small_markets(spark, awkward_tables):
    statement = """
        SELECT mkt_cd, count(*), count(DISTINCT tdlinx_store_cd) AS s, count(DISTINCT master_pkg_sku_cd) AS p,
               count(DISTINCT (tdlinx_store_cd, master_pkg_sku_cd)), s * p
        FROM depletions
        WHERE mkt_cd IS NOT NULL AND tdlinx_store_cd IS NOT NULL AND master_pkg_sku_cd IS NOT NULL
        GROUP BY ROLLUP (mkt_cd)
    """
    assert_same_rows(
        approx_matrix_size(spark, awkward_tables), run_sql(awkward_tables, statement)[1]
    )


@pytest.mark.parametrize("count", [100, 400])
def test_find_duplicate_pairs_shuffles_once_and_scales_partitions_with_row_count(
    spark, count
):
    rows = [(store, 1, 2.0) for store in range(count - 3)] + [
        (0, 1, 2.0),
        (0, 1, 5.0),
        (0, 1, None),
    ]
    with override_settings(spark, {ROWS_PER_TASK: 20}):
        duplicates_df = find_duplicate_pairs(
            make_df(spark, "store int, product int, quantity double", rows)
        )
    assert physical_plan(duplicates_df).count("Exchange hashpartitioning") == 1
    assert duplicates_df.rdd.getNumPartitions() == count // 20
    assert collect_sorted(duplicates_df) == [(0, 1, 4, 2, 2.0, 5.0, 9.0)]
