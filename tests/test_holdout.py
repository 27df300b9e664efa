import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, floor, lit

from nextcase.operators.holdout import (
    Holdout,
    assign_holdout_splits,
    mask_held_out,
    split,
)
from nextcase.operators.ratings import MARKET
from nextcase.plans.evaluation import holdout_split, market_holdout_repeats
from nextcase.plans.shared_sql import HOME_CELLS, MARKET_CELLS
from tests.helpers import assert_same_rows, to_dense, make_df, run_sql, collect_sorted

RATINGS = np.array([[1, 2, 0], [0, 0, 3], [4, 0, 5]])


@pytest.fixture
def three_by_three(spark):
    return make_df(
        spark,
        "store int, product int, rating double",
        [(*index, r) for index, r in np.ndenumerate(RATINGS)],
    )


def generate_cells(spark, num_rows, market="IL"):
    return spark.range(num_rows).select(
        lit(market).alias("market"),
        floor(col("id") / 20).alias("store"),
        (col("id") % 20).alias("product"),
        (col("id") % 7 + 1.0).alias("rating"),
    )


def test_split_rounds_holdout_size_up_and_leaves_test_set_unchanged(three_by_three):
    split_df = split(three_by_three, Holdout(seed=1))
    holdout_mask, train, test = (
        to_dense(collect_sorted(split_df, "store", "product", column))[2]
        for column in ("held_out", "train_rating", "rating")
    )
    assert holdout_mask.sum() == (holdout_mask * RATINGS > 0).sum() == 2
    assert (test == RATINGS).all()
    assert (train == RATINGS * (1 - holdout_mask)).all()


def test_mask_held_out_preserves_shape(three_by_three):
    masked_df = mask_held_out(
        three_by_three.withColumn("held_out", expr("product = 0 AND store IN (0, 2)"))
    )
    assert to_dense(collect_sorted(masked_df, "store", "product", "train_rating"))[
        2
    ].tolist() == [[0, 2, 0], [0, 0, 3], [0, 0, 5]]


@pytest.mark.parametrize(
    ("holdout", "hidden"), [(Holdout(0), []), (Holdout(1, threshold=3), [(4,), (5,)])]
)
def test_split_handles_boundary_fractions_and_threshold(
    three_by_three, holdout, hidden
):
    assert (
        collect_sorted(split(three_by_three, holdout).where("held_out"), "rating")
        == hidden
    )


@pytest.mark.parametrize("options", [{"fraction": 1.1}, {"threshold": -1}])
def test_rejects_invalid_holdout_options(options):
    with pytest.raises(ValueError):
        Holdout(**options)


def test_large_samples_are_exactly_sized_uniform_and_independent(spark):
    num_rows = 40_001
    rows = assign_holdout_splits(generate_cells(spark, num_rows), 6).collect()
    samples = [
        {(row.store, row.product) for row in rows if repeat in row.held_out_in}
        for repeat in range(6)
    ]
    assert (
        {len(sample) for sample in samples}
        == {row.sample_size for row in rows}
        == {12_001}
    )
    for left, right in itertools.combinations(samples, 2):
        assert len(left & right) / num_rows == pytest.approx(0.09, abs=0.01)
    for key_fn in (
        lambda row: row.product,
        lambda row: row.rating,
        lambda row: row.store // 201,
    ):
        total_counts = Counter(map(key_fn, rows))
        holdout_counts = Counter(key_fn(row) for row in rows if 0 in row.held_out_in)
        assert all(
            0.25 < holdout_counts[group] / count < 0.35
            for group, count in total_counts.items()
        )


def test_sampling_depends_on_seed_but_not_row_order_or_other_markets(spark):
    cells_df = generate_cells(spark, 500)
    baseline = collect_sorted(assign_holdout_splits(cells_df, 3, by=MARKET))
    multi_market_df = (
        generate_cells(spark, 90, "AL")
        .unionByName(cells_df.orderBy(desc("product")))
        .repartition(5)
    )
    assert (
        collect_sorted(
            assign_holdout_splits(multi_market_df, 3, by=MARKET).where("market = 'IL'")
        )
        == baseline
    )
    assert (
        collect_sorted(assign_holdout_splits(cells_df, 3, Holdout(seed=1), MARKET))
        != baseline
    )


def test_home_market_split_covers_every_cell(spark, awkward_tables):
    split_df = holdout_split(spark, awkward_tables)
    _, cells = run_sql(
        awkward_tables, f"WITH {HOME_CELLS} SELECT store, product, cell FROM cells"
    )
    assert_same_rows(split_df.select("store", "product", "rating"), cells)
    expected_size = math.ceil(3 * sum(cell > 0 for *_, cell in cells) / 10)
    rows = split_df.collect()
    assert (
        sum(row.held_out for row in rows)
        == sum(row.held_out and row.rating > 0 for row in rows)
        == expected_size
    )
    assert all(
        row.sample_size == expected_size
        and row.train_rating == row.rating * (not row.held_out)
        for row in rows
    )


def test_holdout_size_is_exact_for_every_market_and_repeat(spark, awkward_tables):
    splits_df = market_holdout_repeats(spark, awkward_tables)
    _, cells = run_sql(
        awkward_tables, f"WITH {MARKET_CELLS} SELECT * FROM cells WHERE cell > 0"
    )
    assert_same_rows(splits_df.drop("held_out_in", "sample_size"), cells)
    expected_sizes = {
        market: math.ceil(3 * count / 10)
        for market, count in Counter(cell[0] for cell in cells).items()
    }
    rows = splits_df.collect()
    assert all(
        row.sample_size == expected_sizes[row.market]
        and row.held_out_in == sorted(set(row.held_out_in))
        for row in rows
    )
    holdout_counts = Counter(
        (row.market, repeat) for row in rows for repeat in row.held_out_in
    )
    assert holdout_counts == {
        (market, repeat): size
        for market, size in expected_sizes.items()
        for repeat in range(30)
    }
