"""Sparse document features: hashed words, structural statistics and metadata."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextcase.llm.batches import (
    TokenizedTexts,
    count_values_per_row,
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
)

WORD_BUCKETS, METADATA_BUCKETS = 2**15, 2**10

# Each statistic lies in [0, 1] and is encoded by linear interpolation between the two nearest evenly spaced knots.
_STATISTICS, _KNOTS = 13, 9

NUM_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + _STATISTICS * _KNOTS

_OTHER, _UPPER, _DIGIT, _SENTENCE_MARK, _SYMBOL, _LINE_FEED = range(6)


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte > 127:
        return _OTHER
    if character in ".,;:'":
        return _SENTENCE_MARK
    if unicodedata.category(character)[0] in "PS":
        return _SYMBOL
    return {"Lu": _UPPER, "Nd": _DIGIT}.get(
        unicodedata.category(character), _LINE_FEED if byte == 10 else _OTHER
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


@dataclass(frozen=True)
class Features:
    """A row-major sparse matrix. Row ``i`` has ``lengths[i]`` entries in ``columns`` and ``values``; no row is empty."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "Features":
        entries = concat_ranges(
            lengths_to_offsets(self.lengths)[rows], self.lengths[rows]
        )
        return Features(self.lengths[rows], self.columns[entries], self.values[entries])

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per row. The last axis of ``terms`` indexes the matrix entries."""
        return np.add.reduceat(terms, lengths_to_offsets(self.lengths)[:-1], axis=-1)


def extract_features(texts: pa.Array, metadata: pa.ListArray) -> Features:
    """Extract features from a batch of fewer than 2**16 complete texts, each with a list of metadata hashes."""
    words = TokenizedTexts(texts)
    doc_indices = np.arange(len(texts))
    hashes = words.hashes()
    word_rows, buckets, counts = count_values_per_row(
        words.owners(), hashes % np.uint64(WORD_BUCKETS)
    )

    positions = _compute_text_stats(texts, words, hashes).ravel() * (_KNOTS - 1)
    lower_knots = np.minimum(positions.astype(np.int64), _KNOTS - 2)
    knot_columns = (
        WORD_BUCKETS
        + METADATA_BUCKETS
        + np.tile(np.arange(_STATISTICS) * _KNOTS, len(texts))
        + lower_knots
    )
    knot_rows = np.repeat(doc_indices, _STATISTICS)

    metadata_hashes = metadata.flatten().to_numpy()
    metadata_rows = np.repeat(doc_indices, metadata.value_lengths().to_numpy())
    entries = [
        (word_rows, buckets.view(np.int64), np.sqrt(counts / words.counts[word_rows])),
        (knot_rows, knot_columns, 1 + lower_knots - positions),
        (knot_rows, knot_columns + 1, positions - lower_knots),
        (
            metadata_rows,
            WORD_BUCKETS + metadata_hashes % METADATA_BUCKETS,
            np.ones(len(metadata_hashes)),
        ),
    ]
    rows, columns, values = map(np.concatenate, zip(*entries))
    order = np.argsort(rows, kind="stable")
    return Features(
        np.bincount(rows),
        columns[order].astype(np.int32),
        values[order].astype(np.float32),
    )


def _compute_text_stats(
    texts: pa.Array, words: TokenizedTexts, hashes: np.ndarray
) -> np.ndarray:
    word_rows = words.owners()
    n_words = np.maximum(words.counts, 1)
    word_bytes = pc.binary_length(words.flat).to_numpy()
    n_bytes = np.maximum(words.totals(word_bytes), 1)
    byte_class_counts = np.array(
        [
            np.bincount(
                np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8),
                minlength=_LINE_FEED + 1,
            )
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
    )

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        counts = np.maximum(words.counts - n + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        distinct_ngram_rows, _, _ = count_values_per_row(
            word_rows[starts], hash_ngrams(hashes, n)[starts]
        )
        return (
            counts - np.bincount(distinct_ngram_rows, minlength=len(texts))
        ) / np.maximum(counts, 1)

    repeats_previous = np.zeros(len(word_rows), bool)
    repeats_previous[1:] = (words.codes[1:] == words.codes[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.codes]
    ratios = [
        *(
            byte_class_counts[:, byte_class] / n_bytes
            for byte_class in (_UPPER, _DIGIT, _SENTENCE_MARK, _SYMBOL)
        ),
        byte_class_counts[:, _LINE_FEED] / n_words,
        words.totals(word_bytes <= 3) / n_words,
        words.totals(word_bytes > 20) / n_words,
        words.totals(~has_letter) / n_words,
        words.totals(repeats_previous) / n_words,
    ]
    scaled_stats = [
        duplicate_ngram_ratio(1),
        duplicate_ngram_ratio(3),
        np.log1p(words.counts) / 12,
        n_bytes / n_words / 16,
    ]
    return np.column_stack([*np.sqrt(ratios), *scaled_stats]).clip(0, 1)
