"""Weighted word shingles, with a candidate-pair filter and a Jaccard similarity check."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextcase.llm.batches import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    to_binary_array,
    count_values_per_row,
    hash_ngrams,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    mix_hash64,
)
from nextcase.llm.dart_minhash import WeightedSets

# Floating-point tolerance, so that a similarity exactly at the threshold passes.
_EPSILON = 1e-9


def build_weighted_shingles(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Build each text's lowercase ``shingle_size``-word shingles, weighted by count. A shorter text is one shingle."""
    words = TokenizedTexts(pc.utf8_lower(texts))
    starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
    padded_hashes = np.zeros(len(words.codes) + shingle_size * len(texts), np.uint64)
    padded_hashes[concat_ranges(starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_size + 1, 1)
    shingles = hash_ngrams(padded_hashes, shingle_size)[concat_ranges(starts, counts)]
    return WeightedSets(
        len(texts),
        *count_values_per_row(np.repeat(np.arange(len(texts)), counts), shingles)
    )


def build_fingerprints(multisets: WeightedSets) -> dict[str, pa.Array]:
    """Build the fingerprint columns that `may_be_similar` and `are_similar` need for each multiset.

    ``shingles`` holds sorted 32-bit hashes, one per shingle occurrence, which reduces weighted Jaccard similarity to
    the unweighted case, and ``size`` is their count. ``parity`` is an XOR bitmap in which each hash flips one bit. Its
    width is a power of two, with at least five bits per hash.
    """
    occurrences = (
        np.repeat(multisets.elements, multisets.weights)
        + concat_ranges(0, multisets.weights).view(np.uint64) * GOLDEN_GAMMA
    )
    row_indices, hashes, _ = count_values_per_row(
        np.repeat(multisets.owners, multisets.weights),
        mix_hash64(occurrences) >> np.uint64(32),
    )
    sizes = np.bincount(row_indices, minlength=multisets.count)
    widths = 2 ** np.ceil(np.log2(np.maximum(5 * sizes, 512))).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    flip_counts = np.bincount(
        offsets[row_indices] + hashes.view(np.int64) % widths[row_indices],
        minlength=offsets[-1],
    )
    return {
        "size": pa.array(sizes),
        "parity": to_binary_array(np.packbits(flip_counts & 1), widths // 8),
        "shingles": to_binary_array(hashes.astype("<u4"), sizes),
    }


def may_be_similar(
    sizes: np.ndarray,
    parities: pa.Array,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Flag the ``left``/``right`` row pairs that may be similar, with no false negatives and few false positives.

    Each bit in which two parity bitmaps differ implies a hash that only one side has (Sandes, Teodoro and Melo, 2020).
    """
    max_distances = (sizes[left] + sizes[right]) * (1 - threshold) / (
        1 + threshold
    ) + _EPSILON
    is_candidate = np.abs(sizes[left] - sizes[right]) <= max_distances
    bits = np.frombuffer(b"".join(parities.to_pylist()), np.uint64)
    widths = pc.binary_length(parities).to_numpy() // 8
    offsets = lengths_to_offsets(widths)
    min_widths = np.minimum(widths[left], widths[right])
    for width in np.unique(min_widths[is_candidate]):
        pairs = np.flatnonzero(is_candidate & (min_widths == width))
        is_used = np.zeros(len(sizes), bool)
        is_used[left[pairs]] = is_used[right[pairs]] = True
        # XOR-folding a parity bitmap gives the bitmap for a smaller width.
        segments = bits[concat_ranges(offsets[:-1][is_used], widths[is_used])].reshape(
            -1, width
        )
        folded = np.bitwise_xor.reduceat(
            segments, lengths_to_offsets(widths[is_used] // width)[:-1]
        )
        folded_indices = np.cumsum(is_used) - 1
        for pair_slice in slice_by_weight(np.full(len(pairs), width), 2**18):
            chunk = pairs[pair_slice]
            hamming_distances = np.bitwise_count(
                folded[folded_indices[left[chunk]]]
                ^ folded[folded_indices[right[chunk]]]
            ).sum(axis=1)
            is_candidate[chunk] = hamming_distances <= max_distances[chunk]
    return is_candidate


def are_similar(left: bytes, right: bytes, threshold: float) -> bool:
    """Return whether two ``shingles`` values have a Jaccard similarity of at least ``threshold``."""
    merged = np.sort(np.frombuffer(left + right, "<u4"))
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return bool(
        intersection_size + _EPSILON >= threshold * (len(merged) - intersection_size)
    )
