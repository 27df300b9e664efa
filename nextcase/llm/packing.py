"""Harmonic bin packing (Lee and Lee, 1985) of tokenized documents into training sequences.

A piece in size class ``k`` is longer than ``capacity / (k + 1)`` and no longer than ``capacity / k``, so any ``k`` such
pieces fit in one sequence. Each task packs its documents in input order, keeping one open sequence per size class, so
no size comparisons, sorting or shuffle are needed.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring
from pyspark.sql.pandas.types import from_arrow_schema

from nextcase.llm.batches import rebatch_by_text_bytes
from nextcase.llm.staging import read_vocabulary_file
from nextcase.llm.text import sanitize_text
from nextcase.llm.word_encoder import WordEncoder
from nextcase.session import use_small_batches

_PLACEMENT_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    [("ids", pa.binary()), ("pieces", pa.list_(_PLACEMENT_TYPE))]
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing documents, each terminated by ``end_id``, into sequences of at most ``capacity`` tokens.

    If a piece would leave more than the fraction ``max_padding`` of a sequence in its size class empty, it is split at
    the maximum length of the next class and the short remainder is packed separately. With ``max_padding=1``, only
    documents that exceed the capacity are split.
    """

    end_id: int
    capacity: int = 4096
    max_padding: float = 1 / 32

    def __post_init__(self):
        if self.capacity < 1 or not 0 <= self.max_padding <= 1:
            raise ValueError(
                f"The capacity must be positive and the padding a share: {self}"
            )

    def piece_lengths(self, n_tokens: int) -> Iterator[int]:
        while n_tokens:
            length = min(n_tokens, self.capacity)
            while self.capacity % length > self.max_padding * self.capacity:
                length = self.capacity // (self.capacity // length + 1)
            yield length
            n_tokens -= length


class Piece(NamedTuple):
    """A slice of token ``ids`` beginning at position ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def part(self, begin: int, end: int) -> "Piece":
        return Piece(
            self.doc_id, self.start + begin, self.doc_tokens, self.ids[begin:end].copy()
        )


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig
) -> DataFrame:
    """Tokenize and pack ``docs``, returning ``(sequence_id, n_tokens, ids, pieces)`` for each training sequence.

    ``ids`` holds unpadded little-endian unsigned 32-bit token ids. ``pieces`` records their provenance: ``doc_id``,
    ``start`` in the document, ``length``, the document's ``doc_tokens``, and ``offset`` in the sequence.

    Every token of every row belongs to exactly one piece. A null or empty text produces only the end token. Duplicate
    rows are each packed, a null ``doc_id`` passes through, and other columns are ignored. Which pieces share a sequence
    depends on the order and partitioning of ``docs``; each partition ends with at most one partially filled sequence.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        read_vocabulary_file(spark, tokenizer_path)
    )

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = None
        end_token = np.array([config.end_id], np.uint32)
        for batch in rebatch_by_text_bytes(batches):
            encoder = encoder or WordEncoder(tokenizer_broadcast.value)
            encoded = encoder.encode(batch["text"])
            ids = encoded.values.to_numpy()
            offsets = encoded.offsets.to_pylist()
            for doc_id, start, stop in zip(
                batch["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                yield Piece(
                    doc_id,
                    0,
                    stop - start + 1,
                    np.concatenate([ids[start:stop], end_token]),
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sequences in batched(
            harmonic_bin_pack(tokenize_documents(batches), config),
            2**20 // config.capacity + 1,
        ):
            yield pa.RecordBatch.from_pylist(
                [_sequence_to_row(pieces) for pieces in sequences], _SEQUENCE_SCHEMA
            )

    use_small_batches(docs.sparkSession)
    rows = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return rows.mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    ).selectExpr(
        "monotonically_increasing_id() AS sequence_id",
        "octet_length(ids) DIV 4 AS n_tokens",
        "ids",
        "pieces",
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of `pack_sequences` into one row per piece, with ``ids`` sliced to that piece."""
    piece_ids = substring(
        "ids", (4 * col("offset") + 1).cast("int"), (4 * col("length")).cast("int")
    )
    return sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", piece_ids
    )


def harmonic_bin_pack(
    documents: Iterable[Piece], config: PackingConfig
) -> Iterator[list[Piece]]:
    """Pack one task's documents into sequences, merging any sequences that are still open at the end."""
    open_sequences = defaultdict(list)
    for document in documents:
        start = 0
        for length in config.piece_lengths(len(document.ids)):
            size_class = config.capacity // length
            open_sequences[size_class].append(document.part(start, start + length))
            if len(open_sequences[size_class]) == size_class:
                yield open_sequences.pop(size_class)
            start += length

    sequence, remaining = [], config.capacity
    for piece in (
        piece
        for size_class in sorted(open_sequences)
        for piece in open_sequences[size_class]
    ):
        if len(piece.ids) >= remaining:
            yield [*sequence, piece.part(0, remaining)]
            sequence, piece, remaining = (
                [],
                piece.part(remaining, len(piece.ids)),
                config.capacity,
            )
        if len(piece.ids):
            sequence.append(piece)
            remaining -= len(piece.ids)
    if sequence:
        yield sequence


def _sequence_to_row(pieces: list[Piece]) -> dict:
    offsets = accumulate((len(piece.ids) for piece in pieces), initial=0)
    return {
        "ids": np.concatenate([piece.ids for piece in pieces]).astype("<u4").tobytes(),
        "pieces": [
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            for piece, offset in zip(pieces, offsets)
        ],
    }
