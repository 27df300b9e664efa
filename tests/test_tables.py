"""Tests for tables, warehouse sinks, exports and the shared checkpoint directory."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, raise_error, when

from nextcase.session import new_work_folder, shared_folder, materialize_to_parquet
from nextcase.sources.object_store import ObjectStore
from nextcase.sources.tables import KeyedTable, MarketTable, Table
from tests.helpers import make_df, physical_plan, collect_sorted


def inject_failure(df):
    """Simulate an interrupted job by raising an error when the row with id 3 is evaluated."""
    return df.withColumn(
        "id", when(col("id") == 3, raise_error("stopped")).otherwise(col("id"))
    )


def make_key_value_df(spark, *rows):
    return make_df(spark, "id long, value string", rows)


def test_rewriting_partition_overwrites_only_that_partition(spark, tmp_path):
    table = Table(spark, tmp_path / "with blank")
    for partition, value in [("IL", "old"), ("il/ *", "odd"), ("IL", "new")]:
        previous_snapshot = table.read() if table.parts() else None
        table.write(make_key_value_df(spark, (1, value)), partition)
    reopened = Table(spark, table.path)
    assert reopened.parts() == ["IL", "il/ *"]
    assert collect_sorted(reopened.read()) == [(1, "new"), (1, "odd")]
    assert collect_sorted(previous_snapshot) == [(1, "odd"), (1, "old")]
    assert [Path(folder).name for folder in reopened.unused_folders()] == [
        "00000001.IL"
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        table.write(inject_failure(spark.range(9, numPartitions=3)))
    assert collect_sorted(Table(spark, tmp_path).read()) == [(0,)]
    Table(spark, tmp_path).write(spark.range(0))
    assert collect_sorted(table.read()) == []


def test_read_by_market_handles_arbitrary_codes_and_prunes_partitions(spark, tmp_path):
    markets = ["IL", "IL ", "IL_", "", "01", "a/b=c", "long remark " * 40]
    table = MarketTable(spark, tmp_path)
    table.write(
        make_df(
            spark,
            "market string, n int",
            [(market, n) for n, market in enumerate([*markets, None])],
        )
    )
    assert table.read().count() == 8
    assert [collect_sorted(table.read(market)) for market in markets] == [
        [(market, n)] for n, market in enumerate(markets)
    ]
    assert (
        "m-IL"
        in physical_plan(table.read("IL")).split("PartitionFilters")[1].split("]")[0]
    )


def test_upserts_are_idempotent_and_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], most_changes=3)
    table.replace(make_key_value_df(spark, (1, "base"), (2, "base"), (3, "base")))
    snapshots = {}
    for tag, rows in enumerate(
        [[(1, "a"), (4, "a")], [(1, "b"), (2, None)], [(4, None)], [(2, "d")]]
    ):
        snapshots[str(tag)] = collect_sorted(table.read())
        table.upsert(
            make_key_value_df(spark, *rows),
            str(tag),
            remove_where=col("value").isNull(),
        )
    table.upsert(make_key_value_df(spark, (1, "retried")), "0")
    assert collect_sorted(table.read()) == [(1, "b"), (2, "d"), (3, "base")]
    assert {
        tag: collect_sorted(table.read(before=tag)) for tag in snapshots
    } == snapshots
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_keyed_table_works_after_removing_unused_folders(spark, tmp_path):
    table = KeyedTable(spark, tmp_path / "full", ["id"], most_changes=2)
    for i in range(5):
        table.upsert(make_key_value_df(spark, (0, str(i)), (i + 1, "new")))
    unused = [Path(folder).name for folder in table.unused_folders()]
    assert len(unused) == 2
    shutil.copytree(
        tmp_path / "full", tmp_path / "pruned", ignore=shutil.ignore_patterns(*unused)
    )
    pruned = KeyedTable(spark, tmp_path / "pruned", ["id"])
    pruned.upsert(make_key_value_df(spark, (0, "last")))
    assert collect_sorted(pruned.read()) == [
        (0, "last"),
        *((i, "new") for i in range(1, 6)),
    ]


def test_export_overwrites_previous_export_at_same_key(spark, tmp_path):
    store = ObjectStore(spark, tmp_path.as_uri())
    assert (
        store.export(
            make_key_value_df(spark, (1, "old")),
            "out/weekly scores",
            "csv",
            header=True,
        )
        == "out/weekly-scores"
    )
    store.export(
        make_key_value_df(spark, (2, "new")), "out/weekly scores", "csv", header=True
    )
    assert collect_sorted(
        store.read_export("out/weekly-scores", "csv", header=True)
    ) == [("out/weekly-scores", 2, "new")]
    assert [folder.name for folder in (tmp_path / "out").iterdir()] == ["weekly-scores"]
    assert collect_sorted(
        store.read_csv(None, "out/weekly-scores", header=True), "value"
    ) == [("new",)]
    assert collect_sorted(
        spark.read.csv(str(tmp_path / "out" / "weekly-scores"), header=True)
    ) == [("2", "new")]
    assert any(
        "1,old" in file.read_text() for file in (tmp_path / "_versions").rglob("*.csv")
    )


def test_export_does_not_overwrite_unmanaged_object(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(FileExistsError):
        ObjectStore(spark, tmp_path).export(
            make_key_value_df(spark, (1, "a")), "precious"
        )
    assert [(file.name, file.read_text()) for file in tmp_path.iterdir()] == [
        ("precious", "keep")
    ]


@pytest.mark.parametrize("key", [None, "", "../outside", "/absolute"])
def test_export_rejects_invalid_key_without_writing(spark, tmp_path, key):
    with pytest.raises(ValueError, match="needs a key"):
        ObjectStore(spark, tmp_path / "root").export(
            make_key_value_df(spark, (1, "a")), key
        )
    assert list(tmp_path.iterdir()) == []


def test_read_csv_loads_single_object_with_reader_options(spark, tmp_path):
    (tmp_path / "a+b c.csv").write_text("7;-\n")
    (tmp_path / "other.csv").write_text("8;x\n")
    result = ObjectStore(spark, tmp_path).read_csv(
        "id long, value string", "a+b c.csv", sep=";", nullValue="-"
    )
    assert collect_sorted(result, "object_key", "id", "value") == [
        ("a+b c.csv", 7, None)
    ]
    inferred = ObjectStore(spark, tmp_path).read_csv(
        None, "other.csv", sep=";", inferSchema=True
    )
    assert collect_sorted(inferred, "_c0", "_c1") == [(8, "x")]


def test_intermediate_results_are_written_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_work_folder(spark, "x").startswith(checkpoint_dir) and new_work_folder(
        spark, "x"
    ) != new_work_folder(spark, "x")
    assert all(
        checkpoint_dir in file
        for file in materialize_to_parquet(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
