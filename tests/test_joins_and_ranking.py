import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    create_map,
    length,
    lit,
    spark_partition_id,
    when,
)

from nextcase.limits import BROADCAST_BYTES
from nextcase.operators import joins
from nextcase.operators.joins import KeyFilter, fits_broadcast, lookup_join, salted_join
from nextcase.operators.ranking import number_rows
from nextcase.plans import matrix, matrix_sql, offers, offers_sql, ratings, ratings_sql
from tests.helpers import (
    assert_same_rows,
    make_df,
    physical_plan,
    run_sql,
    override_settings,
    collect_sorted,
    watch,
)

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def skewed(spark):
    """600 rows: a third are copies of one row, and a third have a null key."""
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 3 == 1, col("id").cast("string")
    )
    return spark.range(600, numPartitions=12).select(key.alias("key"))


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_matches_broadcast_lookup(
    spark, no_broadcast, skewed, how, nulls_match
):
    lookup_df = make_df(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("4", 3), (None, 4), ("absent", 5)],
    )
    expected_df = lookup_join(
        skewed, lookup_df, ["key"], how, small=True, nulls_match=nulls_match
    )
    assert collect_sorted(
        lookup_join(skewed, lookup_df, ["key"], how, nulls_match=nulls_match)
    ) == collect_sorted(expected_df)


def test_salted_lookup_distributes_duplicate_rows_across_partitions(
    spark, no_broadcast, skewed
):
    with override_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = lookup_join(
            skewed,
            make_df(spark, "key string, value int", [("hot", 1)]),
            ["key"],
            "inner",
        )
        assert max_partition_size(joined_df) < 150


def test_salted_lookup_distributes_hot_key_from_single_input_partition(
    spark, no_broadcast
):
    df = spark.range(600, numPartitions=1).withColumns(
        {"key": lit("hot"), "tags": create_map("id", "id")}
    )
    with override_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        assert (
            max_partition_size(
                lookup_join(
                    df, make_df(spark, "key string, value int", [("hot", 1)]), ["key"]
                )
            )
            < 250
        )


def test_salted_join_distributes_hot_key_using_precomputed_counts(
    spark, no_broadcast, skewed
):
    lookup_df = make_df(spark, "key string, crowd int", [("hot", 200), ("4", 1)])
    with override_settings(spark, NO_AQE_OR_BROADCAST_CONF), watch(
        joins, "_key_counts"
    ) as key_count_calls:
        joined_df = salted_join(skewed, lookup_df, ["key"], counted="crowd")
        assert collect_sorted(joined_df) == collect_sorted(
            skewed.join(lookup_df, "key")
        )
        assert max_partition_size(joined_df) < 150 and not key_count_calls


def test_clamp_bounds_scan_sales_only_to_materialize_cells(spark, awkward_tables):
    with watch(joins, "cut_lineage") as checkpoint_calls:
        result_df = ratings.market_clamp_bounds(spark, awkward_tables)
    downstream_files = [
        file
        for df in [result_df, *(call[0] for call in checkpoint_calls)]
        for file in df.inputFiles()
    ]
    assert (
        checkpoint_calls
        and downstream_files
        and not [file for file in downstream_files if "depletions" in file]
    )


def test_fits_broadcast_measures_bytes_not_rows(spark):
    with override_settings(spark, {BROADCAST_BYTES: 1000}):
        assert fits_broadcast(make_df(spark, "text string", [("x",)] * 10))
        assert not fits_broadcast(make_df(spark, "text string", [("x" * 2000,)]))
        assert not fits_broadcast(
            make_df(spark, "vector array<double>", [([0.0] * 200,)])
        )
        assert not fits_broadcast(
            make_df(
                spark, "offers array<struct<text: string>>", [([{"text": "x" * 2000}],)]
            )
        )


def test_large_key_filter_is_not_broadcast(spark, no_broadcast, skewed):
    with override_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        filtered_df = KeyFilter(make_df(spark, "key string", [("4",)]), ["key"]).narrow(
            skewed
        )
        assert "Broadcast" not in physical_plan(filtered_df)
        assert collect_sorted(filtered_df) == [("4",)]


def test_rows_are_numbered_without_gaps_across_partitions(spark, skewed):
    df = skewed.withColumn("group", when(length("key") < 3, "short"))
    with override_settings(
        spark, {**NO_AQE_OR_BROADCAST_CONF, "spark.sql.files.maxPartitionBytes": 500}
    ):
        numbered_rows = collect_sorted(
            number_rows(df, [asc_nulls_last("key")], "n", ["group"]),
            "group",
            "n",
            "key",
        )
    assert len(numbered_rows) == 600
    for group in ("short", None):
        row_numbers, keys = zip(*[row[1:] for row in numbered_rows if row[0] == group])
        assert row_numbers == tuple(range(len(keys)))
        assert list(keys) == sorted(keys, key=lambda key: (key is None, key))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (ratings.winsorize_all, ratings_sql.WINSORIZE_ALL),
        (ratings.rating_store_share, ratings_sql.RATING_STORE_SHARE),
        (matrix.store_index_lookup, matrix_sql.STORE_INDEX_LOOKUP),
        (offers.top_new_products, offers_sql.TOP_NEW_PRODUCTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_queries_match_reference_sql_without_broadcast(
    spark, no_broadcast, awkward_tables, query, statement
):
    assert_same_rows(
        query(spark, awkward_tables), run_sql(awkward_tables, statement)[1]
    )
