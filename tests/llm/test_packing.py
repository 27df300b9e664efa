from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nextcase.llm.packing import (
    PackingConfig,
    Piece,
    harmonic_bin_pack,
    pack_sequences,
    explode_pieces,
)
from nextcase.llm.staging import get_tokenizer_path
from nextcase.llm.word_encoder import WordEncoder
from tests.helpers import make_df, physical_plan, collect_sorted, watch
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_document_rows,
    random_text,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x1c\x85\xa0\u0301.,!?'İßŸ",
    "'s",
    "ΑΣ",
    "ÿÀ",
    "cat",
    "Dog",
    "42",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text()
    return WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def pack_lengths(lengths, config):
    return list(
        harmonic_bin_pack(
            (
                Piece(doc_id, 0, size, np.arange(size))
                for doc_id, size in enumerate(lengths)
            ),
            config,
        )
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_slow_path_encodes_only_distinct_non_plain_words():
    encoder = WordEncoder(Path(get_tokenizer_path("word_bpe_49k.json")).read_text())
    with watch(WordEncoder, "_encode_whole") as calls:
        encoder.encode(pa.array(["It's a café, it's 9.", "it's"]))
    assert [call[1].to_pylist() for call in calls] == [["It's", "it's", "9."]]


def test_size_class_determines_documents_per_sequence():
    sequences = pack_lengths(
        [60, 40, 30, 26, 34, 100, 33],
        PackingConfig(end_id=0, capacity=100, max_padding=1),
    )
    assert [[len(piece.ids) for piece in pieces] for pieces in sequences] == [
        [60],
        [40, 34],
        [100],
        [30, 26, 33],
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 700), max_size=60),
    st.sampled_from([1, 7, 256]),
    st.sampled_from([0, 1 / 32, 0.25]),
)
def test_packs_each_token_once_and_only_last_sequence_may_exceed_max_padding(
    lengths, capacity, max_padding
):
    sequences = pack_lengths(lengths, PackingConfig(0, capacity, max_padding))
    sizes = [sum(len(piece.ids) for piece in pieces) for pieces in sequences]
    assert all(0 < size <= capacity for size in sizes)
    assert all(capacity - size <= max_padding * capacity for size in sizes[:-1])
    assert all(piece.ids[0] == piece.start for pieces in sequences for piece in pieces)
    packed_tokens = sorted(
        (piece.doc_id, token_id)
        for pieces in sequences
        for piece in pieces
        for token_id in piece.ids.tolist()
    )
    assert packed_tokens == [
        (doc_id, token_id)
        for doc_id, length in enumerate(lengths)
        for token_id in range(length)
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    rows = (
        make_document_rows(random_text(seed, 7 * seed) for seed in range(80))
        + EDGE_CASE_DOCUMENTS
    )
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    config = PackingConfig(end_id=2, capacity=512)
    pieces_df = explode_pieces(
        pack_sequences(make_documents_df(spark, rows), tokenizer_path, config)
    )
    packed_tokens = Counter()
    layouts = defaultdict(list)
    for sequence_id, offset, length, doc_id, doc_tokens, start, ids in collect_sorted(
        pieces_df,
        "sequence_id",
        "offset",
        "length",
        "doc_id",
        "doc_tokens",
        "start",
        "ids",
    ):
        packed_tokens.update(
            (doc_id, doc_tokens, *indexed_token)
            for indexed_token in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
        )
        layouts[sequence_id].append((offset, length))

    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text, _ in rows
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    for layout in layouts.values():
        offsets, lengths = zip(*layout)
        assert (*offsets, sum(lengths)) == tuple(
            accumulate(lengths, initial=0)
        ) and sum(lengths) <= 512
    assert packed_tokens.total() > 0.98 * 512 * len(layouts)
    assert "Exchange" not in physical_plan(
        pack_sequences(make_df(spark, DOCUMENT_SCHEMA, rows), tokenizer_path, config)
    )
