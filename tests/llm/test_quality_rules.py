import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, spark_partition_id

from nextcase.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    compute_text_metrics,
)
from nextcase.llm.queries_sql import QUALITY_RULES_SQL
from tests.helpers import (
    assert_same_rows,
    physical_plan,
    run_sql,
    override_settings,
    collect_sorted,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_document_rows,
    random_text,
)

FOOTER = random_text(1000, 38)


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a b ", "é#", "\n", "\n", "\t", "\r\n", "<😀> "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    rows = (
        make_document_rows([*texts, "a a a", "a a a a", "a bc d ab c d"])
        + EDGE_CASE_DOCUMENTS
    )
    metrics_df = make_documents_df(spark, rows).select(
        "doc_id", compute_text_metrics(coalesce("text", lit(""))).alias("measures")
    )
    assert_same_rows(
        metrics_df.select("doc_id", "measures.*"),
        [(doc_id, *brute_force.text_metrics(text)) for doc_id, text, _ in rows],
    )


def test_removes_frequent_lines_per_host_and_rejects_mostly_boilerplate_documents(
    spark, no_broadcast
):
    def make_footer(page_number: int) -> str:
        return (
            f"  {FOOTER.upper() if page_number % 2 else FOOTER}\tpage {page_number}\r"
        )

    rows = [
        (n, f"{make_footer(n)}\n{random_text(n, 90)}\n\n{make_footer(n + 99)}", None)
        for n in range(5)
    ]
    rows += [(5, f"{random_text(5, 39)}\n{make_footer(5)}", None)] * 2
    rows += [
        (n, f"{random_text(n, 39)}\n{make_footer(n)}", "five times only")
        for n in range(10, 15)
    ]
    rows += [(n, random_text(20, 60), "copies") for n in range(20, 40)]
    rows += [
        (40, random_text(40, 49), "a"),
        (41, random_text(41, 50), "a"),
        (42, f"{random_text(42, 30)} " * 2, "a"),
    ]
    result_df = apply_quality_rules(
        make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS)
    )

    expected = [(n, False, True, 2, 80, f"{random_text(n, 90)}\n") for n in range(5)]
    expected += [(5, False, False, 1, 40, random_text(5, 39))] * 2
    for doc_id, text, _ in rows[7:] + EDGE_CASE_DOCUMENTS:
        base_failed = doc_id == 42 or len(brute_force.split_words(text)) < 50
        expected.append((doc_id, base_failed, not base_failed, 0, 0, text or ""))
    columns = (
        "doc_id",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "clean_text",
    )
    assert_same_rows(result_df.select(*columns), expected)
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas")
        if operator in physical_plan(result_df)
    ]


def test_boilerplate_detection_depends_only_on_document_count(spark):
    rows = make_document_rows(
        f"{random_text(n, 3)}\n{'rare' if n < 10 else 'common'}" for n in range(100)
    )
    result_df = apply_quality_rules(make_documents_df(spark, rows))
    assert collect_sorted(result_df, "doc_id", "n_removed_lines") == [
        (n, 1) for n in range(100)
    ]
    result_df = apply_quality_rules(
        make_documents_df(spark, rows), QualityThresholds(max_line_documents=10)
    )
    assert collect_sorted(result_df, "doc_id", "n_removed_lines") == [
        (n, int(n >= 10)) for n in range(100)
    ]


@pytest.mark.parametrize("unrelated", [0, 1_500])
def test_unrelated_documents_on_same_host_do_not_affect_results(
    spark, tmp_path, unrelated
):
    texts = [f"{random_text(n, 90 if n < 5 else 30)}\n{FOOTER}" for n in range(6)]
    texts += [f"{random_text(n, 30)}\n{random_text(1001, 38)}" for n in range(6, 11)]
    texts += [random_text(2000 + n, 50) for n in range(unrelated)]
    expected = [(n, True, 1, 38, random_text(n, 90)) for n in range(5)] + [
        (5, False, 1, 38, random_text(5, 30))
    ]
    expected += [(n, True, 0, 0, texts[n]) for n in range(6, len(texts))]

    docs_df = make_documents_df(spark, make_document_rows(texts))
    columns = ["doc_id", "kept", "n_removed_lines", "n_removed_words"]
    assert_same_rows(
        apply_quality_rules(docs_df).select(*columns, "clean_text"), expected
    )

    pq.write_table(
        docs_df.select("doc_id", "text", "source").toArrow(),
        tmp_path / "documents.parquet",
    )
    _, sql_rows = run_sql(
        str(tmp_path),
        f"SELECT {', '.join(columns)} FROM ({QUALITY_RULES_SQL}) ORDER BY doc_id",
    )
    assert sql_rows == [row[:-1] for row in expected]


def test_duplicate_texts_do_not_cause_partition_skew(spark, no_broadcast):
    texts = [f"{random_text(min(n, 30), 3)}\n{FOOTER}" for n in range(330)]
    with override_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        result_df = apply_quality_rules(
            make_documents_df(spark, make_document_rows(texts))
        )
        assert collect_sorted(result_df, "doc_id", "clean_text") == [
            (n, random_text(min(n, 30), 3)) for n in range(330)
        ]
        partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
            F.sum("n_removed_lines").alias("lines")
        )
        assert max(collect_sorted(partition_counts_df, "lines")) < (200,)
