"""NumPy and Arrow helpers for the batches of rows that a task works through."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` consecutive values from each position that has so many."""
    count = max(len(hashes) - length + 1, 0)
    grams = np.zeros(count, np.uint64)
    for step in range(length):
        grams *= GOLDEN_GAMMA
        grams += hashes[step : step + count]
    return mix_hash64(grams)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each length, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of rows that agree in all ``keys``."""
    begins = np.zeros(len(keys[0]), bool)
    begins[:1] = True
    for key in keys:
        begins[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices, each of which weighs less than ``limit`` without its last item."""
    starts, _ = find_runs(lengths_to_offsets(weights)[:-1] // limit)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def slice_by_text_bytes(
    texts: pa.Array, limit: int = 2**21, row_bytes: int = 64
) -> Iterator[slice]:
    """Slices of about ``limit`` bytes, counting ``row_bytes`` extra for each text. No text is cut."""
    return slice_by_weight(
        pc.binary_length(texts).to_numpy().astype(np.int64) + row_bytes, limit
    )


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = 2**21, row_bytes: int = 64
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``text``, which bounds a task's memory."""
    for batch in batches:
        for rows in slice_by_text_bytes(batch["text"], limit, row_bytes):
            yield batch[rows]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``keys``, in batches that split no group. The caller bounds the size of a group."""
    held = []
    for batch in batches:
        batch = pa.concat_batches([*held, batch])
        starts, _ = find_runs(*(batch[key].to_numpy() for key in keys))
        last = int(starts[-1]) if len(starts) else 0
        held = [batch[last:]]
        if last:
            yield batch[:last]
    yield from (batch for batch in held if len(batch))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """The bytes of each run of ``lengths`` values."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


class TokenizedTexts:
    """The words of some texts, laid end to end, as exact codes into the ``vocabulary`` of those texts.

    Whatever is costly per word is worked out for the vocabulary and spread by ``codes``.
    """

    def __init__(self, texts: pa.Array):
        parts = pc.ascii_split_whitespace(texts)
        flat = parts.flatten()
        real = pc.binary_length(flat).to_numpy() > 0
        self.flat: pa.Array = flat if real.all() else flat.filter(real)
        self.offsets = lengths_to_offsets(real)[
            lengths_to_offsets(parts.value_lengths().to_numpy())
        ]
        self.counts = np.diff(self.offsets)
        encoded = self.flat.dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()

    def owners(self) -> np.ndarray:
        """The position of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self) -> list[bytes]:
        """The vocabulary in UTF-8."""
        return (
            self.vocabulary.cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every batch."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.spellings()), np.uint64)[
            self.codes
        ]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Each text's sum of whole numbers given per word."""
        return np.diff(lengths_to_offsets(values)[self.offsets])


def count_values_per_row(
    owners: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of an owner, below 2**16, and the low 48 bits of a value, in order, with their counts."""
    packed = np.sort(
        owners.astype(np.uint64) << np.uint64(48)
        | values.astype(np.uint64) & np.uint64(2**48 - 1)
    )
    starts, counts = find_runs(packed)
    distinct = packed[starts]
    return (
        (distinct >> np.uint64(48)).astype(np.int64),
        distinct & np.uint64(2**48 - 1),
        counts,
    )
