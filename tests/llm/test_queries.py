"""Tests for the built-in queries and the corpus pipeline on sample and empty tables."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from nextcase.llm import queries, queries_sql
from nextcase.llm.staging import stage_to_storage, get_tokenizer_path
from tests.helpers import assert_same_rows, run_sql, collect_sorted, watch
from tests.llm import brute_force

SCHEMAS = {
    queries.near_duplicates: "doc_id:bigint,class_id:bigint,class_size:bigint,kept:boolean",
    queries.token_counts: "doc_id:bigint,n_words:bigint,n_tokens:bigint,n_unknown:bigint",
    queries.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.packed_pieces: (
        "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,sequence_id:bigint,offset:bigint"
    ),
    queries.secret_spans: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.quality_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean"
    ),
    queries.passage_removals: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    corpus_pipeline.run: "doc_id:bigint,start:bigint,length:bigint",
}


@pytest.fixture(scope="module")
def empty_tables(small_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in (
        "documents.parquet",
        "labels.parquet",
        "pages.parquet",
        "embeddings.parquet",
    ):
        pq.write_table(
            pq.read_schema(Path(small_tables, name)).empty_table(), data_dir / name
        )
    return str(data_dir)


def load_texts(data_dir: str) -> dict[int, str]:
    return dict(
        run_sql(data_dir, "SELECT doc_id, coalesce(text, '') FROM documents")[1]
    )


@pytest.mark.parametrize("query", SCHEMAS, ids=lambda query: query.__name__)
def test_empty_tables_give_empty_results(spark, empty_tables, query):
    result_df = query(spark, empty_tables)
    assert result_df.schema.simpleString().startswith(f"struct<{SCHEMAS[query]}")
    assert result_df.collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, queries_sql.QUALITY_RULES_SQL),
        (queries.passage_removals, queries_sql.PASSAGE_REMOVAL_SQL),
    ],
    ids=["quality_verdicts", "passage_removals"],
)
def test_queries_match_reference_sql(spark, medium_tables, query, statement):
    result_df, (columns, expected) = query(spark, medium_tables), run_sql(
        medium_tables, statement
    )
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)


def test_embedding_neighbours_meet_recall_target(spark, medium_tables):
    ids, vectors = zip(
        *run_sql(medium_tables, "SELECT vec_id, embedding FROM embeddings")[1]
    )
    ground_truth = brute_force.nearest_neighbors(
        ids, vectors, [vec_id for vec_id in ids if vec_id % 100 == 0], 10
    )
    actual_pairs = set(
        collect_sorted(
            queries.embedding_neighbours(spark, medium_tables), "query_id", "vec_id"
        )
    )
    assert (
        np.mean(
            [
                (query_id, vec_id) in actual_pairs
                for query_id, top_k in ground_truth.items()
                for vec_id, _ in top_k
            ]
        )
        >= 0.9
    )


def test_secret_counts_and_digests_match_brute_force(spark, medium_tables):
    expected = []
    for doc_id, text in load_texts(medium_tables).items():
        spans = brute_force.find_base_secrets(text)
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest())
        )
    assert_same_rows(queries.secret_spans(spark, medium_tables).drop("spans"), expected)


def test_packed_piece_checksums_match_reference_tokenizer(spark, small_tables):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in load_texts(small_tables).items()
    }
    pieces = collect_sorted(
        queries.packed_pieces(spark, small_tables),
        "doc_id",
        "start",
        "length",
        "ids_crc32",
    )
    assert sum(piece[2] for piece in pieces) == sum(map(len, token_ids.values()))
    for doc_id, start, length, checksum in pieces:
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4").tobytes()
        )


def test_quality_model_predicts_held_out_documents_without_label_leakage(
    spark, medium_tables
):
    with watch(queries, "fit_quality_model") as fit_calls:
        scores = collect_sorted(
            queries.quality_scores(spark, medium_tables),
            "doc_id",
            "held_out",
            "predicted",
        )
    labels = dict(run_sql(medium_tables, "SELECT doc_id, quality FROM labels")[1])
    held_out = {
        doc_id: predicted for doc_id, is_held_out, predicted in scores if is_held_out
    }
    assert held_out.keys() == {
        doc_id for doc_id, _, _ in scores if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert not held_out.keys() & {
        doc_id for (doc_id,) in collect_sorted(fit_calls[0][1], "doc_id")
    }
    assert (
        np.mean(
            [
                held_out[doc_id] == labels[doc_id]
                for doc_id in held_out.keys() & labels.keys()
            ]
        )
        >= 0.95
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, small_tables):
    docs_df = queries.read(spark, small_tables, "documents")
    high_quality_rows = run_sql(
        small_tables,
        "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1",
    )[1]
    # The token is a fake test credential.
    text_with_secret = (
        " ".join(
            reversed(max(high_quality_rows, key=lambda row: len(row[0]))[0].split())
        )
        + ' token = "madeup123456"'
    )
    edge_case_rows = [
        (None, None, None, None, None),
        (-1, "", "en", None, 0),
        *[(-2, text_with_secret, None, None, None)] * 2,
    ]
    stage_dfs = [
        docs_df.union(spark.createDataFrame(edge_case_rows, docs_df.schema)).selectExpr(
            "*", "1 AS score", "2 AS row"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stage_to_storage(stage(spark, stage_dfs[-1], small_tables)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, redacted, mixed = (
        collect_sorted(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    assert Counter(filtered) < Counter(raw) and len(filtered) > 0.75 * len(raw)
    cluster_labels = brute_force.near_duplicate_classes([text for _, text in filtered])
    assert len(set(cluster_labels)) == len(deduplicated) < len(filtered)
    assert len({cluster_labels[filtered.index(row)] for row in deduplicated}) == len(
        deduplicated
    )
    assert [doc_id for doc_id, _ in redacted] == [doc_id for doc_id, _ in deduplicated]
    assert any(brute_force.find_base_secrets(text) for _, text in deduplicated)
    assert not any(brute_force.find_base_secrets(text) for _, text in redacted)
    assert set(mixed) < set(redacted) and set(Counter(mixed).values()) == {1, 2}
    assert collect_sorted(stage_dfs[-1].where("start = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in mixed
    ]
