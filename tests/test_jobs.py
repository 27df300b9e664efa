"""Test how batch jobs handle interruptions, reruns and existing targets."""

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from nextcase.cli import main, get_builtin_queries
from nextcase.jobs.offer_table import OfferTable
from nextcase.operators.deliveries import delivered_pairs
from nextcase.operators.offers import filter_purchases
from nextcase.sources.dataset import Dataset
from nextcase.sources.tables import KeyedTable, Table
from tests.helpers import (
    make_df,
    collect_sorted,
    watch,
)


@pytest.fixture
def data(spark, awkward_tables):
    return Dataset(spark, awkward_tables)


@pytest.fixture(params=["folder", "catalog"])
def target(request, tmp_path):
    return (
        str(tmp_path / "with blank")
        if request.param == "folder"
        else f"default.{tmp_path.name}"
    )


def read_published_target(spark, target):
    return spark.read.parquet(target) if "/" in target else spark.table(target)


def with_market(market, df):
    return df.withColumn("market", lit(market))


def test_withdraw_delivered_upserts_only_affected_stores_and_is_idempotent(
    spark, data, tmp_path
):
    offer_table = OfferTable(spark, tmp_path)
    purchases_df = filter_purchases(data.market_sales().cells())
    delivered_df = delivered_pairs(data.lines())
    offer_table.publish(data.models(), purchases_df)
    affected_stores = set(
        collect_sorted(
            offer_table.read().join(delivered_df, delivered_df.columns),
            "market",
            "store",
        )
    )
    with watch(KeyedTable, "upsert") as upsert_calls:
        for _ in range(2):
            offer_table.withdraw_delivered(data.models(), purchases_df, delivered_df)
    assert [
        set(collect_sorted(call[1], "market", "store")) for call in upsert_calls
    ] == [affected_stores]
    assert offer_table.read().join(delivered_df, delivered_df.columns).isEmpty()


def test_cli_runs_job_with_custom_column_names(spark, data, tmp_path, capsys):
    make_df(
        spark, "Shop long, Sku string, Cases int", [(1, "7", 3), (2, "x", 1)]
    ).createOrReplaceTempView("own_sales")
    main(
        [
            "single-market",
            "--sales",
            "own_sales",
            "--catalog",
            data.restore_files("catalog_files"),
        ]
        + ["--target", str(tmp_path / "scores"), "--grid", '{"factors": [2]}']
        + [
            "--store-column",
            "Shop",
            "--product-column",
            "Sku",
            "--quantity-column",
            "Cases",
        ],
        spark,
    )
    assert json.loads(capsys.readouterr().out)["factors"] == 2
    scores_df = spark.read.parquet(str(tmp_path / "scores"))
    assert scores_df.columns == ["Shop", "Sku", "prediction", "master_sku_dsc"]
    assert set(collect_sorted(scores_df, "Shop", "Sku")) == {
        (1, "7"),
        (1, "x"),
        (2, "7"),
        (2, "x"),
    }


def test_cli_reads_external_table_and_reports_from_saved_search(
    spark, data, tmp_path, capsys
):
    sales = [("1", "7", 3.0), ("2", "7", 1.0), ("2", "x", 1.0)]
    schema = "tdlinx_store_cd string, master_pkg_sku_cd string, l90_ty_qty double"
    make_df(spark, schema, sales).write.orc(f"{tmp_path}/s")
    (tmp_path / "sales.json").write_text(
        json.dumps({"format": "orc", "path": f"{tmp_path}/s"})
    )
    search_args = ["--search-folder", f"{tmp_path}/search"]
    catalog_args = ["--catalog", data.restore_files("catalog_files")]
    table_args = [
        "--sales",
        f"@{tmp_path}/sales.json",
        "--target",
        f"{tmp_path}/scores",
    ]
    main(
        [
            "single-market",
            *table_args,
            *search_args,
            *catalog_args,
            "--grid",
            '{"factors": [1, 2]}',
        ],
        spark,
    )
    main(
        [
            "candidate-scores",
            *search_args,
            "--param-id",
            "1",
            "--target",
            f"{tmp_path}/candidate",
        ],
        spark,
    )
    assert (
        collect_sorted(spark.read.parquet(f"{tmp_path}/candidate"), "param_id")
        == [(1,)] * 4
    )
    main(
        [
            "store-report",
            *search_args,
            *catalog_args,
            "--store",
            "1",
            "--target",
            f"{tmp_path}/report",
        ],
        spark,
    )
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["products"] == ["x"]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/report"), "product", "actual"
    ) == [("7", 1.39), ("x", 0)]


def test_cli_lists_and_runs_queries(spark, awkward_tables, tmp_path, capsys):
    main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(get_builtin_queries())
    main(
        [
            "query",
            "stocked_codes",
            "--data",
            awkward_tables,
            "--target",
            str(tmp_path / "codes"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "codes")).columns == ["kind", "code"]
