"""Queries that run each corpus operator with its production settings on a directory of standard tables.

The tables are ``documents`` (doc_id, text, source, n_chars), ``labels`` (doc_id, quality), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding). Where an operator returns texts, its query reports their digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from nextcase.llm.hash_forest import find_nearest_neighbours
from nextcase.llm.html_text import extract_main_text
from nextcase.llm.mixing import MixPlan, round_robin_weights, plan_mix
from nextcase.llm.near_duplicates import cluster_near_duplicates
from nextcase.llm.packing import PackingConfig, pack_sequences, explode_pieces
from nextcase.llm.quality_model import (
    QualityModel,
    TrainingConfig,
    fit_quality_model,
    score_quality,
)
from nextcase.llm.quality_rules import apply_quality_rules
from nextcase.llm.repeated_passages import remove_repeated_passages
from nextcase.llm.secret_scan import BASE_RULES, find_secrets
from nextcase.llm.staging import get_tokenizer_path
from nextcase.llm.token_counts import WordPieceAutomaton, count_tokens, read_word_pieces

# Minimum score for a document to be classified as high quality.
MIN_QUALITY = 0.7

# Size of the data mix as a multiple of the corpus word count.
MIX_BUDGET = 1.5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using greedy word-piece matching on a 50,000-entry byte-level vocabulary."""
    automaton = WordPieceAutomaton(
        *read_word_pieces(spark, get_tokenizer_path("byte_bpe_50k.json"))
    )
    return count_tokens(read(spark, data_dir, "documents"), automaton)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 100 == 0), k=10
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into sequences of 4,096 tokens."""
    return packed(read(spark, data_dir, "documents")).drop("ids")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, plus counts and a digest for the three base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words `plan_default_mix` samples from each document, along with its source's size and target."""
    report = plan_default_mix(read(spark, data_dir, "documents")).report(MIX_BUDGET)
    return report.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the model from `train_default_quality_model`, flagging those held out from training."""
    docs = read(spark, data_dir, "documents")
    scores = score_quality(
        docs, train_default_quality_model(docs, read(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules after per-source boilerplate removal."""
    return apply_quality_rules(read(spark, data_dir, "documents")).drop("clean_text")


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and report each document's removed word count and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read(spark, data_dir, "documents"), window_words=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def train_default_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality model on the text and ``n_chars``, holding out a quarter of the labels."""
    return fit_quality_model(
        docs, labels.where(~_is_held_out()), TrainingConfig(metadata=("n_chars",))
    )


def plan_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix that assigns weights 3, 1, 2 to the ordered sources round-robin, with at most two passes per source."""
    return plan_mix(docs, round_robin_weights([3, 1, 2]), [MIX_BUDGET], max_passes=2)


def packed(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences with end token id 2, returning each piece's ids, checksum and position."""
    pieces = explode_pieces(
        pack_sequences(
            docs,
            get_tokenizer_path("word_bpe_49k.json"),
            PackingConfig(end_id=2, capacity=4096),
        )
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
