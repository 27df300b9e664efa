"""Batch tokenization that encodes each distinct word only once."""

from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from nextcase.llm.batches import TokenizedTexts, to_list_array, lengths_to_offsets

# Latin-1 letters with optional trailing punctuation, which covers nearly every word of Western European prose.
_PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,:;!?]*)$"

# Maximum number of units (runs of letters or punctuation) whose ids an encoder caches; common ones appear first.
_MAX_CACHE_ENTRIES = 300_000

# Synthetic texts used to verify that the fast path produces the same ids as the tokenizer.
_PROBE_TEXTS = [
    "The  cat's\tÉTÉ, größer!?\n\nmañana. 2024 naïve;",
    " x\r\ny -- 漢字 e\u0301 \u0301 Zyxwv ",
    "",
]


class WordEncoder:
    """Encodes texts to token ids with a `tokenizers` definition, without special tokens, padding or truncation.

    A tokenizer that marks word ends and ignores case and whitespace encodes each word independently. Each distinct word
    is then encoded once per batch. Plain words go directly to the tokenizer's model and are cached for later
    batches. If this fast path gives different ids on the probe texts, the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._by_word = False
        self._units = pa.array([], pa.string())
        self._unit_ids = pa.array([], pa.list_(pa.uint32()))
        if suffix:
            self._model = Tokenizer(self._tokenizer.model)
            self._model.pre_tokenizer = pre_tokenizers.Sequence(
                [
                    pre_tokenizers.WhitespaceSplit(),
                    pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
                ]
            )
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            covers_alphabet = all(
                char + suffix in vocabulary
                for char in pre_tokenizers.ByteLevel.alphabet()
            )
            probes = pa.array(_PROBE_TEXTS)
            self._by_word = covers_alphabet and self._encode_words(probes).equals(
                self._encode_whole(probes)
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of unsigned 32-bit token ids for each text."""
        return self._encode_words(texts) if self._by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        ids = (
            np.array(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                np.uint32,
            )
            for text in texts.to_numpy(zero_copy_only=False)
        )
        return pa.array(ids, pa.list_(pa.uint32()))

    def _encode_words(self, texts: pa.Array) -> pa.ListArray:
        words = TokenizedTexts(texts)
        matches = pc.extract_regex(words.vocabulary, _PLAIN_WORD_PATTERN)
        is_plain = matches.is_valid().to_numpy(zero_copy_only=False)
        letters, punctuation = matches.filter(is_plain).flatten()
        units = pa.concat_arrays(
            [pc.utf8_lower(letters), punctuation]
        ).dictionary_encode()
        interleaved_indices = (
            units.indices.to_numpy().reshape(2, len(letters)).T.ravel()
        )
        plain_ids = _concat_lists(
            self._recall_units(units.dictionary).take(interleaved_indices),
            np.full(len(letters), 2),
        )

        encoded_words = pa.concat_arrays(
            [plain_ids, self._encode_whole(words.vocabulary.filter(~is_plain))]
        )
        word_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(letters) + np.cumsum(~is_plain)
            ).astype(np.int32)
            - 1
        )
        return _concat_lists(
            encoded_words.take(word_indices[words.codes]), words.counts
        )

    def _recall_units(self, units: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``units``, encoding only the cache misses."""
        unit_indices = (
            pc.index_in(self._units, value_set=units).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(units), -1)
        cache_indices[unit_indices[unit_indices >= 0]] = np.flatnonzero(
            unit_indices >= 0
        )
        cache_misses = units.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._units) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._unit_ids, self._encode_units(cache_misses)])
        if len(ids) <= _MAX_CACHE_ENTRIES:
            self._units, self._unit_ids = (
                pa.concat_arrays([self._units, cache_misses]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_units(self, units: pa.Array) -> pa.ListArray:
        """Encode many units per tokenizer call, then split the ids at the end-of-word tokens."""
        lines = (
            " ".join(chunk)
            for chunk in batched(units.to_numpy(zero_copy_only=False), 256)
        )
        encodings = (
            self._model.encode_batch_fast([line], add_special_tokens=False)[0]
            for line in lines
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        lengths = np.zeros(len(units), np.int64)
        lengths[pc.binary_length(units).to_numpy() > 0] = np.diff(
            np.flatnonzero(self._ends_word[ids]), prepend=-1
        )
        return to_list_array(ids, lengths)


def _concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups whose sizes are given by ``counts``."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(counts)), lists.values
    )
