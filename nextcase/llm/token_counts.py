"""Greedy WordPiece token counts in linear time, using the automaton of Song, Salcianu, Song, Dopson and Zhou (2021)."""

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextcase.llm.batches import TokenizedTexts, rebatch_by_text_bytes
from nextcase.llm.staging import read_vocabulary_file
from nextcase.llm.text import sanitize_text
from nextcase.session import use_small_batches

_WORD_START, _MID_WORD, _NO_STATE = 0, 1, -1


class WordPieceAutomaton:
    """A trie of word-initial pieces and a trie of continuation pieces, with failure links.

    When the next byte has no edge, greedy matching would emit some pieces and continue with the remaining bytes.
    A state's failure link leads to the state for those bytes, and ``_popped`` is the number of pieces emitted. No byte
    is read twice and no piece is materialized.
    """

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ):
        children: list[dict[int, int]] = [{}, {}]
        terminal_states = set()
        for root, pieces in (
            (_WORD_START, initial_pieces),
            (_MID_WORD, continuation_pieces),
        ):
            for piece in pieces:
                state = root
                for byte in piece:
                    state = children[state].setdefault(byte, len(children))
                    if state == len(children):
                        children.append({})
                terminal_states.add(state)

        self._edges = {
            state << 8 | byte: child
            for state, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._failure = [_NO_STATE] * len(children)
        self._popped = [0] * len(children)
        queue = deque([_WORD_START, _MID_WORD])
        while queue:
            parent = queue.popleft()
            for byte, state in children[parent].items():
                queue.append(state)
                if state in terminal_states:
                    self._failure[state], self._popped[state] = _MID_WORD, 1
                    continue
                fallback = self._failure[parent]
                popped = self._popped[parent]
                while fallback != _NO_STATE and byte not in children[fallback]:
                    fallback, popped = (
                        self._failure[fallback],
                        popped + self._popped[fallback],
                    )
                if fallback != _NO_STATE:
                    self._failure[state], self._popped[state] = (
                        children[fallback][byte],
                        popped,
                    )

    def count(self, word: bytes) -> int:
        """Count the pieces in the longest-match-first split of ``word``, or return 0 if it can't be tokenized."""
        edges = self._edges
        failure = self._failure
        popped = self._popped
        state, n_pieces = _WORD_START, 0
        for byte in word:
            while (next_state := edges.get(state << 8 | byte)) is None:
                state, n_pieces = failure[state], n_pieces + popped[state]
                if state == _NO_STATE:
                    return 0
            state = next_state
        while state != _MID_WORD:
            state, n_pieces = failure[state], n_pieces + popped[state]
            if state == _NO_STATE:
                return 0
        return n_pieces


def read_word_pieces(spark: SparkSession, path: str) -> tuple[list[bytes], list[bytes]]:
    """Read the word-initial and continuation pieces from a ``vocab.txt`` or a tokenizer JSON file.

    In a WordPiece vocabulary, ``##`` marks continuation pieces. In a byte-level vocabulary, a leading space marks
    word-initial pieces; any single byte may start a word too, so no word is unknown.
    """
    content = read_vocabulary_file(spark, path)
    if not path.endswith(".json"):
        return _split_by_marker(content.replace("\r\n", "\n").split("\n"), "##")
    model = json.loads(content)["model"]
    if model.get("continuing_subword_prefix"):
        return _split_by_marker(model["vocab"], model["continuing_subword_prefix"])
    byte_decoder = _build_byte_decoder()
    if model.get("end_of_word_suffix") or not all(
        char in model["vocab"] for char in byte_decoder
    ):
        raise ValueError(
            f"{path} holds neither a word-piece vocabulary nor a byte-level one that marks word starts"
        )
    pieces = [
        bytes(map(byte_decoder.get, piece))
        for piece in model["vocab"]
        if set(piece) <= byte_decoder.keys()
    ]
    initial_pieces = [
        piece.removeprefix(b" ")
        for piece in pieces
        if piece.startswith(b" ") or len(piece) == 1
    ]
    return initial_pieces, [piece for piece in pieces if not piece.startswith(b" ")]


def count_tokens(docs: DataFrame, automaton: WordPieceAutomaton) -> DataFrame:
    """Return ``(doc_id, n_words, n_tokens, n_unknown)`` for each row of ``docs``, without a shuffle.

    Words are not normalized or limited in length. A word that can't be tokenized is unknown and counts as one token.
    A null or empty text has no words. Null ids and duplicate rows pass through, and other columns are ignored.
    """

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_pieces = lru_cache(2**17)(automaton.count)
        for batch in rebatch_by_text_bytes(batches):
            words = TokenizedTexts(batch["text"])
            piece_counts = np.fromiter(map(count_pieces, words.spellings()), np.int64)[
                words.codes
            ]
            n_unknown = words.totals(piece_counts == 0)
            counts = {
                "n_words": words.counts,
                "n_tokens": words.totals(piece_counts) + n_unknown,
                "n_unknown": n_unknown,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **counts})

    use_small_batches(docs.sparkSession)
    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(
        count_batch_tokens, "doc_id long, n_words long, n_tokens long, n_unknown long"
    )


def _split_by_marker(
    pieces: Iterable[str], marker: str
) -> tuple[list[bytes], list[bytes]]:
    initial_pieces, continuation_pieces = [], []
    for piece in pieces:
        (continuation_pieces if piece.startswith(marker) else initial_pieces).append(
            piece.removeprefix(marker).encode()
        )
    return initial_pieces, continuation_pieces


def _build_byte_decoder() -> dict[str, int]:
    """Map the characters of a byte-level vocabulary back to bytes.

    Visible Latin-1 bytes represent themselves; the other bytes are assigned code points from U+0100.
    """
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(0x100 + index): byte for index, byte in enumerate(remapped)
    }
