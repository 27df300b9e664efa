"""Exact removal of repeated passages by super-k-mer partitioning (Li et al., 2013; Deorowicz et al., 2015).

A window's *minimiser* is the smallest hash among its word n-grams, so identical windows have the same one. Consecutive
windows usually share a minimiser, and each such *run* is shuffled to that minimiser's bucket as one compressed string.
This shuffles about three words per corpus word instead of a whole window. Each bucket sorts its windows by their
actual words to find duplicates; hashes only determine the partitioning.

A skewed bucket is salted into parts. Each part resolves its local duplicates and emits one representative (the
``witness``) of each distinct window for a second count across parts, which is keyed by the window text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    left,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from nextcase.limits import Limit
from nextcase.llm.batches import (
    TokenizedTexts,
    to_list_array,
    hash_ngrams,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    find_runs,
    rebatch_by_text_bytes,
    rebatch_by_group,
)
from nextcase.llm.staging import stage_to_storage
from nextcase.llm.text import sanitize_text
from nextcase.operators.joins import equi_join, lookup_join
from nextcase.session import use_small_batches

# Target number of runs of one minimiser to sort together. Affects speed and memory use, not results.
RUNS_PER_BUCKET = Limit("spark.nextcase.llm.bucketRuns", 2_048)

_NGRAM_SIZE = 5
_MAX_WINDOWS_PER_RUN = 512

# Limits on sample count, sample length and size for training the compression dictionary. They don't affect results.
_EXCERPTS = 4_000
_EXCERPT_CHARACTERS = 400
_DICTIONARY_BYTES = 2**15

_DOCUMENT_KEYS = ["doc_id", "content"]
_RUN_SCHEMA = "doc_id long, content long, start int, windows int, minimiser long, recurs boolean, packed binary"
_MATCH_SCHEMA = "doc_id long, content long, start int, windows int, witness string"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove each word covered by a window of ``window_words`` words that also occurs anywhere else in ``docs``.

    Returns ``(doc_id, n_words, n_removed, kept_text, removed)`` for each row. ``kept_text`` joins the remaining words
    with single spaces, and ``removed`` lists the ranges of word positions, zero-based and end-exclusive. ``docs`` is
    read three times, so it should be materialized.

    Every occurrence is removed, including repeats within a document, and duplicates are detected on the original
    input. A duplicate row counts as another occurrence. Nothing is removed from a text shorter than a window, and a
    null text is treated as empty. Null and duplicate ids pass through, and other columns are ignored.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    use_small_batches(docs.sparkSession)
    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    texts_df = texts_df.withColumn("content", xxhash64("text"))
    dictionary = _build_compression_dictionary(texts_df)
    buckets_df = _bucket_runs(texts_df, window_words, dictionary)
    matches_df = stage_to_storage(
        buckets_df.mapInArrow(
            partial(_count_windows, window_words, dictionary), _MATCH_SCHEMA
        )
    )

    local_matches_df = matches_df.where("witness IS NULL")
    cross_part_matches_df = (
        matches_df.where("witness IS NOT NULL")
        .withColumn("parts", count("*").over(Window.partitionBy("witness")))
        .where("parts > 1 AND windows > 0")
        .drop("parts")
    )
    covered_span = struct(
        "start", (col("start") + col("windows") + window_words - 1).alias("end")
    )
    spans_df = (
        local_matches_df.union(cross_part_matches_df)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_set(covered_span).alias("spans"))
    )
    joined_df = equi_join(
        texts_df, stage_to_storage(spans_df), _DOCUMENT_KEYS, "left", nulls_match=True
    )
    return joined_df.select("doc_id", "text", "spans").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _bucket_runs(
    texts_df: DataFrame, window_words: int, dictionary: bytes
) -> DataFrame:
    """Partition and sort all runs by ``minimiser`` and ``part``; ``parts`` is null unless the bucket was salted."""
    runs_per_part = RUNS_PER_BUCKET.of(texts_df.sparkSession)
    skewed_buckets_df = stage_to_storage(
        texts_df.select("text")
        .mapInArrow(partial(_count_runs, window_words), "minimiser long, runs long")
        .groupBy("minimiser")
        .agg(ceil(F.sum("runs") / runs_per_part).alias("parts"))
        .where("parts > 1")
    )
    runs_df = texts_df.mapInArrow(
        partial(_pack_runs, window_words, dictionary), _RUN_SCHEMA
    )
    # Hashing in the input partition id spreads out even duplicate rows, and is deterministic across task retries.
    salt = pmod(xxhash64(*_DOCUMENT_KEYS, "start", "origin"), coalesce("parts", lit(1)))
    return (
        lookup_join(
            runs_df.withColumn("origin", spark_partition_id()),
            skewed_buckets_df,
            ["minimiser"],
        )
        .withColumn("part", salt)
        .drop("origin")
        .repartition("minimiser", "part")
        .sortWithinPartitions("minimiser", "part")
    )


def _build_compression_dictionary(texts_df: DataFrame) -> bytes:
    """Train a shared Zstandard dictionary, since runs are too short to compress well on their own."""
    excerpts = texts_df.select(left("text", lit(_EXCERPT_CHARACTERS))).take(_EXCERPTS)
    try:
        samples = [excerpt.encode() for (excerpt,) in excerpts]
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


class _MinimiserRuns:
    """Runs of consecutive windows that share a minimiser, for a batch of texts.

    Each run has a text index (``owner``), a start in the flattened words (``first``), a window count (``windows``)
    and a ``minimiser``.
    """

    def __init__(self, words: TokenizedTexts, window_words: int):
        ngram_size = min(_NGRAM_SIZE, window_words)
        self._grams = hash_ngrams(words.hashes(), ngram_size)
        self._grams_per_window = window_words - ngram_size + 1
        rolling_min, width = self._grams, 1
        while width < self._grams_per_window:
            step = min(width, self._grams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step

        window_counts = np.maximum(words.counts - window_words + 1, 0)
        row_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        window_starts = concat_ranges(words.offsets[:-1], window_counts)
        run_starts, self.windows = find_runs(
            row_indices,
            rolling_min[window_starts],
            concat_ranges(0, window_counts) // _MAX_WINDOWS_PER_RUN,
        )
        self.owner = row_indices[run_starts]
        self.first = window_starts[run_starts]
        self.minimiser = rolling_min[self.first]

    def recurs(self) -> np.ndarray:
        """Flag runs that contain their minimiser more than once. Only these can have internal duplicate windows."""
        ngram_counts = self.windows + self._grams_per_window - 1
        is_minimiser = self._grams[
            concat_ranges(self.first, ngram_counts)
        ] == np.repeat(self.minimiser, ngram_counts)
        return (
            np.diff(lengths_to_offsets(is_minimiser)[lengths_to_offsets(ngram_counts)])
            > 1
        )


def _count_runs(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        minimisers, counts = np.unique(
            _MinimiserRuns(TokenizedTexts(batch["text"]), window_words).minimiser,
            return_counts=True,
        )
        yield pa.record_batch({"minimiser": minimisers.view(np.int64), "runs": counts})


def _pack_runs(
    window_words: int, dictionary: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(
        1, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    ).compress
    for batch in rebatch_by_text_bytes(batches):
        words = TokenizedTexts(batch["text"])
        runs = _MinimiserRuns(words, window_words)
        joined_bytes = (
            _join_words(words.flat, np.array([len(words.flat)]))
            .cast(pa.binary())[0]
            .as_py()
        )
        byte_offsets = lengths_to_offsets(pc.binary_length(words.flat).to_numpy() + 1)
        starts, ends = (
            byte_offsets[runs.first],
            byte_offsets[runs.first + runs.windows + window_words - 1] - 1,
        )
        compressed = [
            compress(joined_bytes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                **{name: batch[name].take(runs.owner) for name in _DOCUMENT_KEYS},
                "start": (runs.first - words.offsets[runs.owner]).astype(np.int32),
                "windows": runs.windows.astype(np.int32),
                "minimiser": runs.minimiser.view(np.int64),
                "recurs": runs.recurs(),
                "packed": pa.array(compressed, pa.binary()),
            }
        )


def _join_words(words: pa.Array, counts: np.ndarray) -> pa.Array:
    return pc.binary_join(to_list_array(words.cast(pa.string()), counts), " ")


def _count_windows(
    window_words: int, dictionary: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    for batch in rebatch_by_group(batches, ["minimiser", "part"]):
        _, bucket_sizes = find_runs(
            batch["minimiser"].to_numpy(), batch["part"].to_numpy()
        )
        # Most runs are alone in their bucket and can be skipped without decompressing them.
        shares_bucket = pc.or_(
            batch["parts"].is_valid(), np.repeat(bucket_sizes > 1, bucket_sizes)
        )
        batch = batch.filter(pc.or_(shares_bucket, batch["recurs"]))
        bucket_offsets = lengths_to_offsets(
            find_runs(batch["minimiser"].to_numpy(), batch["part"].to_numpy())[1]
        )
        for bucket_slice in slice_by_weight(
            np.diff(lengths_to_offsets(batch["windows"].to_numpy())[bucket_offsets])
            * window_words,
            2**20,
        ):
            chunk = batch[
                bucket_offsets[bucket_slice.start] : bucket_offsets[bucket_slice.stop]
            ]
            texts = pa.array(
                [decompress(compressed) for compressed in chunk["packed"].to_pylist()],
                pa.string(),
            )
            yield from _find_duplicate_windows(
                chunk, TokenizedTexts(texts), window_words
            )


def _find_duplicate_windows(
    runs: pa.RecordBatch, words: TokenizedTexts, window_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of duplicate windows in ``runs``, then one representative per distinct window in salted buckets.

    A representative has ``windows`` = 1 if it is unique locally and still needs the cross-part check. It has 0 if it
    is already reported as a duplicate and only contributes to the cross-part count.
    """
    window_counts = runs["windows"].to_numpy()
    run_starts = runs["start"].to_numpy()
    run_indices = np.repeat(np.arange(len(runs)), window_counts)
    window_starts = concat_ranges(words.offsets[:-1], window_counts)
    window_keys = (
        sliding_window_view(words.codes, window_words)[window_starts]
        .view(f"V{4 * window_words}")
        .ravel()
    )
    order = np.argsort(window_keys, kind="stable")
    group_starts, group_sizes = find_runs(window_keys[order])
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = np.repeat(group_sizes > 1, group_sizes)

    def build_match_batch(
        indices: np.ndarray, n_windows: np.ndarray, window_texts: pa.Array
    ) -> pa.RecordBatch:
        starts = (
            run_starts[run_indices[indices]]
            + window_starts[indices]
            - words.offsets[run_indices[indices]]
        )
        match_columns = {
            "start": starts.astype(np.int32),
            "windows": n_windows.astype(np.int32),
            "witness": window_texts,
        }
        return pa.record_batch(
            {name: runs[name].take(run_indices[indices]) for name in _DOCUMENT_KEYS}
            | match_columns
        )

    range_starts, lengths = find_runs(run_indices, is_duplicate)
    range_starts, lengths = (
        range_starts[is_duplicate[range_starts]],
        lengths[is_duplicate[range_starts]],
    )
    yield build_match_batch(
        range_starts, lengths, pa.nulls(len(range_starts), pa.string())
    )

    distinct_indices = order[group_starts]
    representatives = np.sort(
        distinct_indices[
            runs["parts"]
            .is_valid()
            .to_numpy(zero_copy_only=False)[run_indices[distinct_indices]]
        ]
    )
    lengths = np.full(len(representatives), window_words)
    representative_texts = _join_words(
        words.flat.take(concat_ranges(window_starts[representatives], lengths)), lengths
    )
    yield build_match_batch(
        representatives, ~is_duplicate[representatives], representative_texts
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        words, spans = TokenizedTexts(batch["text"]), batch["spans"].flatten()
        doc_offsets = np.repeat(
            words.offsets[:-1], batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        start_counts, end_counts = (
            np.bincount(
                doc_offsets + spans.field(boundary).to_numpy(),
                minlength=len(words.flat) + 1,
            )
            for boundary in ("start", "end")
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
        row_indices = words.owners()
        n_removed = words.totals(is_removed)

        flat_starts, lengths = find_runs(row_indices, is_removed)
        flat_starts, lengths = (
            flat_starts[is_removed[flat_starts]],
            lengths[is_removed[flat_starts]],
        )
        starts = flat_starts - words.offsets[row_indices[flat_starts]]
        merged_spans = pa.StructArray.from_arrays(
            [starts, starts + lengths], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "kept_text": _join_words(
                    words.flat.filter(~is_removed), words.counts - n_removed
                ),
                "removed": to_list_array(
                    merged_spans,
                    np.bincount(row_indices[flat_starts], minlength=len(batch)),
                ),
            }
        )
