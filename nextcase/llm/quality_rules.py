"""Rule-based quality checks with per-host boilerplate removal. Uses only built-in column functions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    isnull,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from nextcase.llm.staging import stage_to_storage
from nextcase.llm.text import WORD_PATTERN, bind_once, sanitize_text, split_words
from nextcase.operators.joins import salted_join

# The characters that count as symbols.
SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate if it occurs in more than ``max_line_documents`` documents from one host, regardless of the
    host's document count. A document is rejected if boilerplate removal drops more than ``max_removed_percent`` of its
    words or leaves fewer than ``min_words_left``. Regardless of boilerplate, it is also rejected if it has fewer than
    ``min_words`` words or more than ``max_repeat_percent`` of its words are in repeated trigrams.
    """

    max_line_documents: int = 5
    max_removed_percent: int = 50
    min_words_left: int = 25
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Compute text metrics, remove per-host boilerplate lines and apply the thresholds to each row of ``docs``.

    Returns ``doc_id``, the fields of `compute_text_metrics`, ``base_failed`` (too short or repetitive), ``kept``,
    ``n_removed_lines``, ``n_removed_words`` and ``clean_text``. Texts are shuffled only if ``clean_text`` is used.
    Skewed join keys (very common lines and heavily duplicated texts) are salted across several tasks.

    Lines are compared after lower-casing, collapsing whitespace and replacing each number with 0; lines without words
    are kept. Documents with identical texts, such as duplicate rows, count once and get the same result, so duplicates
    alone don't make a line frequent. Null hosts are grouped as one host. A null text is treated as empty and fails.
    Other columns are ignored.
    """
    rows = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        xxhash64(host, isnull(host)).alias("host"),
    )
    rows = rows.withColumns(
        {"content": xxhash64("text"), "bytes": octet_length("text")}
    )
    document_keys = ["host", "content", "bytes"]

    line_key = explode(transform(split("text", "\n"), _line_key))
    lines = stage_to_storage(
        rows.withColumn("row", monotonically_increasing_id())
        .select(*document_keys, "row", line_key.alias("key"))
        .groupBy(*document_keys, "row", "key.line", "key.words")
        .agg(count("*").alias("times"))
        .where("words > 0")
        .groupBy(*document_keys, "line", "words", "times")
        .agg(count("*").alias("copies"))
    )
    frequent_lines = stage_to_storage(
        lines.groupBy("host", "line")
        .count()
        .where(col("count") > thresholds.max_line_documents)
    )
    removals = stage_to_storage(
        salted_join(lines, frequent_lines, ["host", "line"], counted="count")
        .groupBy(*document_keys)
        .agg(
            F.max("copies").alias("copies"),
            collect_list("line").alias("boilerplate"),
            F.sum("times").alias("n_removed_lines"),
            F.sum(col("times") * col("words")).alias("n_removed_words"),
        )
    )

    n_words = col("n_words")
    n_removed = col("n_removed_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    boilerplate_failed = (
        100 * n_removed > thresholds.max_removed_percent * n_words
    ) | (n_words - n_removed < thresholds.min_words_left)
    rows_with_metrics = rows.withColumn("measures", compute_text_metrics(col("text")))
    return (
        salted_join(
            rows_with_metrics, removals, document_keys, "left", counted="copies"
        )
        .fillna(0, ["n_removed_lines", "n_removed_words"])
        .select("*", "measures.*")
        .select(
            "doc_id",
            "measures.*",
            base_failed.alias("base_failed"),
            (~base_failed & ~boilerplate_failed).alias("kept"),
            "n_removed_lines",
            "n_removed_words",
            _remove_lines(col("text"), col("boilerplate")).alias("clean_text"),
        )
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of metrics computed from ``text`` alone.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines that contain
    a word and duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once).
    """
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                lines_with_words,
                lambda lines: size(lines) - size(array_distinct(lines)),
            ),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_ngram_words(words)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return bind_once(split_words(text), build_metrics)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Duplicates are found by sorting all trigrams by hash, then sorting the few that share a hash by their text.
    """

    def hash_trigram(start: Column) -> Column:
        return shiftleft(
            xxhash64(words[start], words[start + 1], words[start + 2]), 32
        ).bitwiseOR(start)

    def resolve_trigram(hashed_trigram: Column) -> Column:
        start = hashed_trigram.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start + 1, 3)).alias("spelling"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, index: least(get(starts, index + 1) - start, lit(3))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    candidates = _filter_duplicate_keys(
        transform(sequence(lit(0), size(words) - 3), hash_trigram),
        lambda x: shiftright(x, 32),
    )
    repeated = _filter_duplicate_keys(
        transform(candidates, resolve_trigram), lambda trigram: trigram["spelling"]
    )
    return bind_once(sort_array(repeated["start"]), count_covered_words)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Sorting the items must order them by ``key``."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_adjacent_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, index - 1)), key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, has_adjacent_duplicate)

    return bind_once(sort_array(items), keep_duplicates)


def _line_key(line: Column) -> Column:
    """Return a struct with the normalised line's hash (``line``) and word count (``words``)."""
    normalised = split_words(regexp_replace(lower(line), "[0-9]+", "0"))
    return bind_once(
        normalised,
        lambda words: struct(xxhash64(words).alias("line"), size(words).alias("words")),
    )


def _remove_lines(text: Column, line_hashes: Column) -> Column:
    remaining_lines = F.filter(
        split(text, "\n"),
        lambda line: ~array_contains(line_hashes, _line_key(line)["line"]),
    )
    return when(line_hashes.isNull(), text).otherwise(array_join(remaining_lines, "\n"))
