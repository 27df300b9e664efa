import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from nextcase.llm.staging import get_tokenizer_path
from nextcase.llm.token_counts import WordPieceAutomaton, count_tokens, read_word_pieces
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents_df, random_words

vocabularies = st.sets(
    st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=14
)


@settings(max_examples=500, deadline=None)
@given(
    vocabularies,
    vocabularies,
    st.text("abc", min_size=1, max_size=14).map(str.encode),
    st.booleans(),
)
def test_automaton_count_matches_greedy_tokenization(
    initial_pieces, continuation_pieces, word, include_alphabet
):
    letters = {b"a", b"b", b"c"} if include_alphabet else set()
    pieces = initial_pieces | letters, continuation_pieces | letters
    assert WordPieceAutomaton(*pieces).count(word) == brute_force.count_greedy_tokens(
        word, *pieces
    )


def test_partial_matches_of_long_piece_do_not_backtrack():
    automaton = WordPieceAutomaton([b"a"], [b"a", b"a" * 20_000 + b"b"])
    assert automaton.count(b"a" * 300_000) == 300_000


@pytest.mark.parametrize("name", ["vocab.txt", "tokenizer.json"])
def test_counts_match_reference_wordpiece_tokenizer(spark, tmp_path, name):
    prefixes = sorted(
        {
            word[:length]
            for word in random_words(0, 300)
            for length in (1, 2, 4)
            if "u" not in word
        }
    )
    vocabulary = {
        piece: token_id
        for token_id, piece in enumerate(
            ["[UNK]", *prefixes, *(f"##{prefix}" for prefix in prefixes)]
        )
    }
    tokenizer_json = json.dumps(
        {"model": {"vocab": vocabulary, "continuing_subword_prefix": "##"}}
    )
    (tmp_path / name).write_text(
        tokenizer_json if name.endswith(".json") else "\n".join(vocabulary)
    )
    words = random_words(1, 500)
    model = WordPiece(vocabulary, unk_token="[UNK]")
    tokens = [token.value for word in words for token in model.tokenize(word)]
    automaton = WordPieceAutomaton(*read_word_pieces(spark, str(tmp_path / name)))
    counts_df = count_tokens(
        make_documents_df(spark, [(1, " ".join(words), "a")]), automaton
    )
    assert 0 < tokens.count("[UNK]") < 500
    assert_same_rows(counts_df, [(1, 500, len(tokens), tokens.count("[UNK]"))])


def test_byte_level_vocabulary_yields_no_unknown_tokens_on_edge_cases(spark):
    pieces = [
        set(piece_group)
        for piece_group in read_word_pieces(
            spark, get_tokenizer_path("byte_bpe_50k.json")
        )
    ]
    expected = []
    for doc_id, text, _ in EDGE_CASE_DOCUMENTS:
        counts = [
            brute_force.count_greedy_tokens(word.encode(), *pieces)
            for word in brute_force.split_words(text)
        ]
        expected.append((doc_id, len(counts), sum(counts), 0))
    assert_same_rows(
        count_tokens(
            make_documents_df(spark, EDGE_CASE_DOCUMENTS), WordPieceAutomaton(*pieces)
        ),
        expected,
    )


def test_rejects_vocabulary_with_end_of_word_suffix(spark):
    with pytest.raises(ValueError, match="neither"):
        read_word_pieces(spark, get_tokenizer_path("word_bpe_49k.json"))
