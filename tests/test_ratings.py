import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from nextcase.functions.columns import rounded
from nextcase.operators.history import TransformStep, get_transform_history
from nextcase.operators.ratings import (
    MARKET,
    Roles,
    binary_rating,
    apply_column_mapping,
    clamp_bounds,
    estimate_clamp_bounds,
    log_rating,
    replace_at_or_below,
    store_share_rating,
    sum_cells,
    prepare_training_ratings,
    winsorize,
)
from nextcase.plans.ratings import approx_clamp_bounds
from nextcase.session import session_settings
from nextcase.sources.dataset import Dataset
from tests.helpers import (
    assert_same_rows,
    make_df,
    physical_plan,
    make_ratings_df,
    run_sql,
    collect_sorted,
)


def make_single_store_ratings(spark, quantities):
    return make_ratings_df(
        spark,
        [
            ("A1234", f"{index:03d}", quantity)
            for index, quantity in enumerate(quantities)
        ],
    )


def collect_in_product_order(ratings, column):
    return [value for _, value in collect_sorted(ratings, "product", column)]


@pytest.mark.parametrize(
    ("options", "quantities", "expected"),
    [
        ({}, [0, -1, 1, -0.1, -10, None], [0, 0, 1, 0, 0, None]),
        ({"threshold": 1, "value": -1}, [1, -1, 10, -0.1, -10], [-1, -1, 10, -1, -1]),
    ],
)
def test_replaces_quantities_at_or_below_threshold(
    spark, options, quantities, expected
):
    cleaned = replace_at_or_below(
        make_single_store_ratings(spark, quantities), **options
    )
    assert collect_in_product_order(cleaned, "quantity") == expected
    assert (
        collect_in_product_order(replace_at_or_below(cleaned, **options), "quantity")
        == expected
    )


@pytest.mark.parametrize(
    ("tail", "ignore_zero", "quantities", "expected"),
    [
        (0.2, True, [1, 2, 3, 4, 5], [2, 2, 3, 4, 4]),
        (0.5, True, [0, 0, 3, 4, 5], [0, 0, 4, 4, 4]),
        (0.2, False, [0, 2, 3, 4, 5], [2, 2, 3, 4, 4]),
        (0.2, False, [1, 2, 3, 4, 5, None], [2, 2, 3, 4, 4, None]),
        (0.5, True, [1, 2, 3, 4], [3, 3, 3, 3]),
        (0.1, True, [0, 0], [0, 0]),
    ],
)
def test_winsorize_clamps_to_observed_values(
    spark, tail, ignore_zero, quantities, expected
):
    assert (
        collect_in_product_order(
            winsorize(
                make_single_store_ratings(spark, quantities), tail, tail, ignore_zero
            ),
            "quantity",
        )
        == expected
    )


any_quantity = (
    st.floats(allow_nan=False, allow_infinity=False)
    | st.floats(1, 1 + 1e-9)
    | st.sampled_from([0.0, 2.0])
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(any_quantity, min_size=1, max_size=60), min_size=1),
    st.floats(0, 0.99),
    st.floats(0, 0.99),
)
def test_clamp_bounds_match_order_statistics_per_group(spark, groups, lower, upper):
    df = make_df(
        spark,
        "market int, quantity double",
        [(m, q) for m, group in enumerate(groups) for q in group],
    )
    expected = [
        (
            market,
            sorted(group)[int(lower * len(group))],
            sorted(group)[-int(upper * len(group)) - 1],
        )
        for market, group in enumerate(groups)
    ]
    assert (
        collect_sorted(clamp_bounds(df, lower, upper, ignore_zero=False, by=MARKET))
        == expected
    )


@pytest.mark.parametrize("tails", [(-0.1, 0.1), (0.1, 1.0)])
def test_winsorize_rejects_invalid_tail_fractions(spark, tails):
    with pytest.raises(ValueError, match="Tail fractions"):
        winsorize(make_single_store_ratings(spark, [1]), *tails)


def test_estimated_bounds_are_within_rank_error_tolerance(spark):
    num_rows = 300_000
    df = spark.range(1, num_rows + 1, numPartitions=5).select(
        ((col("id") * 7919) % num_rows + 1.0).alias("quantity")
    )
    n, low, high = estimate_clamp_bounds(df).first()
    assert n == num_rows
    assert (low, high) == pytest.approx(
        (num_rows // 10 + 1, num_rows - num_rows // 10), abs=num_rows / 1000
    )


def test_estimated_bounds_of_small_markets_are_exact(spark, awkward_tables):
    _, markets = run_sql(
        awkward_tables,
        "SELECT mkt_cd, list(l90_ty_qty ORDER BY l90_ty_qty) FROM depletions "
        "WHERE mkt_cd IS NOT NULL AND isfinite(l90_ty_qty) AND l90_ty_qty > 0 GROUP BY mkt_cd",
    )
    expected = [
        (market, len(x), x[len(x) // 10], x[-(len(x) // 10) - 1])
        for market, x in markets
    ]
    assert_same_rows(approx_clamp_bounds(spark, awkward_tables), expected)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [0, 0, 0, 1, 1, 0]),
        ({"positive": 2, "negative": -2, "threshold": 2}, [-2, -2, -2, 2, 2, -2]),
    ],
)
def test_binary_ratings_treat_nan_as_not_purchased(spark, options, expected):
    assert (
        collect_in_product_order(
            binary_rating(
                make_single_store_ratings(spark, [-1, -2, 0, 4, 5, math.nan]), **options
            ),
            "rating",
        )
        == expected
    )


def test_log_ratings(spark):
    assert sum(
        collect_in_product_order(
            log_rating(make_single_store_ratings(spark, [0, 0, 1, 2, 3])), "rating"
        )
    ) == pytest.approx(3.178, abs=5e-4)
    assert collect_in_product_order(
        log_rating(make_single_store_ratings(spark, [-1, -2, None])), "rating"
    ) == [None, None, None]


def test_store_shares(spark):
    shares = store_share_rating(make_single_store_ratings(spark, [20, 50, 15, 10, 5]))
    assert collect_in_product_order(shares, "rating") == [0.20, 0.50, 0.15, 0.10, 0.05]
    assert collect_in_product_order(
        store_share_rating(make_single_store_ratings(spark, [5, -5])), "rating"
    ) == [None, None]


def test_store_shares_divide_by_raw_total_by_default(spark):
    cleaned = replace_at_or_below(make_single_store_ratings(spark, [10, -5]))
    assert collect_in_product_order(store_share_rating(cleaned), "rating") == [2, 0]
    assert collect_in_product_order(
        store_share_rating(cleaned, of="quantity"), "rating"
    ) == [1, 0]


def test_rating_defaults_to_quantity_until_explicitly_set(spark):
    cleaned = replace_at_or_below(make_single_store_ratings(spark, [-3, 4]))
    assert collect_in_product_order(cleaned, "rating") == [0, 4]
    assert collect_in_product_order(
        replace_at_or_below(binary_rating(cleaned), threshold=9), "rating"
    ) == [0, 1]
    assert collect_in_product_order(
        log_rating(binary_rating(cleaned)), "rating"
    ) == pytest.approx([0, math.log(5)])


def test_transform_history_survives_parquet_round_trip(spark, tmp_path):
    log_rating(
        winsorize(
            replace_at_or_below(make_single_store_ratings(spark, [1, 2])), 0.2, 0.3
        )
    ).write.parquet(str(tmp_path / "r"))
    assert get_transform_history(spark.read.parquet(str(tmp_path / "r"))) == [
        TransformStep(1, "quantity", "q", "at or below 0 set to 0"),
        TransformStep(
            2, "quantity", "q", "non-zero values clamped at tails 0.2 and 0.3"
        ),
        TransformStep(3, "rating", "q", "ln(1 + quantity)"),
    ]


def test_sum_cells_rejects_cleaned_rows(spark):
    with pytest.raises(ValueError, match="before cleaning"):
        sum_cells(replace_at_or_below(make_single_store_ratings(spark, [1])))


def test_column_mapping_is_validated_case_insensitively(spark):
    sales = make_df(spark, "S long, P string, Q int", [(7, "a", 2)])
    assert collect_sorted(apply_column_mapping(sales, Roles("s", "p", "q"))) == [
        (7, "a", 2.0, 2.0, 2.0)
    ]
    with pytest.raises(ValueError, match="shop"):
        apply_column_mapping(sales, Roles("shop", "p", "q"))
    with pytest.raises(TypeError, match="not numeric"):
        apply_column_mapping(sales, Roles("s", "q", "p"))


def test_ratings_are_prepared_independently_per_market(spark, small_tables):
    sales = Dataset(spark, small_tables).market_sales()
    expected = prepare_training_ratings(sales.raw.where("mkt_cd = 'AK'"))
    assert_same_rows(
        sales.ratings().where("market = 'AK'").drop("market"), collect_sorted(expected)
    )


def test_scan_pushes_down_market_filter_and_prunes_columns(spark, small_tables):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = physical_plan(
            Dataset(spark, small_tables).market_sales().cells().where("market = 'AK'")
        )
    assert "EqualTo(mkt_cd,AK)" in plan
    assert "l90_ly_qty" not in plan


def test_rounding_matches_numpy(spark):
    values = [0.125, 0.545, 0.575, 1.015]
    result = make_df(spark, "x double", [(value,) for value in values]).select(
        rounded(col("x")).alias("x")
    )
    assert (
        [value for (value,) in collect_sorted(result)]
        == [0.12, 0.55, 0.57, 1.01]
        == list(np.round(values, 2))
    )
