"""Secret detection: an Aho-Corasick keyword search, a regex anchored at each hit, then checksum validation."""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from nextcase.llm.text import sanitize_text
from nextcase.session import use_small_batches


def _build_char_class_table(classes: dict[str, str]) -> bytes:
    """Build a translation table that maps each character class to its symbol, and all other bytes to ``.``."""
    symbols = {char: symbol for symbol, chars in classes.items() for char in chars}
    return "".join(symbols.get(chr(code), ".") for code in range(256)).encode()


# Translation tables (views) applied before the keyword search. A secret without a fixed prefix uses a keyword made of
# character classes: ``.hhh`` is the start of a run of three hex digits. A leading ``.`` is not part of the secret.
LOWERCASE_TABLE = bytes(range(256)).lower()
HEX_CLASS_TABLE = _build_char_class_table({"h": "0123456789abcdef"})
ALPHANUMERIC_CLASS_TABLE = _build_char_class_table(
    {"0": string.digits, "A": string.ascii_uppercase}
)

# The Base62 and Base58 alphabets.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def has_crc32_suffix(token: str) -> bool:
    """Check that the last six characters are the Base62-encoded CRC-32 of the preceding thirty."""
    return _decode_base_n(token[-6:], _BASE62) == zlib.crc32(token[-36:-6].encode())


def has_base58_check(key: str) -> bool:
    """Check that the last 4 of an extended key's 82 bytes are a prefix of the double SHA-256 of the rest."""
    decoded = _decode_base_n(key, _BASE58).to_bytes(82)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest())
        .digest()
        .startswith(decoded[-4:])
    )


def has_luhn_digit(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_mod97_digits(iban: str) -> bool:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


@dataclass(frozen=True)
class Rule:
    """A detection rule. Every valid match of ``pattern`` must start with one of ``keywords`` in ``view``.

    The secret is the ``value`` group if there is one, otherwise the whole match. It is valid if it has at least
    ``min_length`` characters and satisfies ``checksum``. Matches are leftmost and non-overlapping, valid or not.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 0
    checksum: Callable[[str], bool] | None = None
    view: bytes = LOWERCASE_TABLE


BASE_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    Rule("access", ("akia",), r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", ("." + "h" * 24,), r"[0-9a-f]+", min_length=24, view=HEX_CLASS_TABLE),
)

RULES = (
    *BASE_RULES,
    Rule(
        "checked_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}",
        checksum=has_crc32_suffix,
    ),
    Rule(
        "wallet_key", ("xprv",), rf"xprv[{_BASE58}]{{107}}", checksum=has_base58_check
    ),
    Rule(
        "card",
        (".0000",),
        r"\b(?=[2-6])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})\b",
        checksum=has_luhn_digit,
        view=ALPHANUMERIC_CLASS_TABLE,
    ),
    Rule(
        "iban",
        (".AA00",),
        r"\b[A-Z]{2}\d{2}[A-Z0-9]{11,30}\b",
        checksum=has_mod97_digits,
        view=ALPHANUMERIC_CLASS_TABLE,
    ),
    Rule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----(?:[^-]++|-(?!----))++-----END \1-----",
    ),
)


class Span(NamedTuple):
    """End-exclusive code point offsets of a match and of the secret within it."""

    kind: str
    start: int
    end: int
    value_start: int
    value_end: int


_SPANS_TYPE = pa.list_(
    pa.struct(
        [(name, pa.string() if name == "kind" else pa.int64()) for name in Span._fields]
    )
)


class Scanner:
    """Compiled detection rules, with one Aho-Corasick keyword automaton per view."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automata = {rule.view: ahocorasick.Automaton() for rule in rules}
        for rule_index, rule in enumerate(rules):
            automaton = self._automata[rule.view]
            for keyword in rule.keywords:
                length = len(
                    keyword
                    if rule.view == LOWERCASE_TABLE
                    else keyword.removeprefix(".")
                )
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (length, rule_index)]
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the spans of the secrets in ``text``, sorted by start offset and then by rule order."""
        # One byte per code point preserves offsets; the leading space lets a character-class keyword match at offset 0.
        ascii_bytes = b" " + text.encode("ascii", "replace")
        hits = sorted(
            (end - length, rule_index)
            for view, automaton in self._automata.items()
            for end, entries in automaton.iter(
                ascii_bytes.translate(view).decode("latin-1")
            )
            for length, rule_index in entries
        )
        spans = []
        last_match_ends = [0] * len(self._rules)
        for start, rule_index in hits:
            if start < last_match_ends[rule_index] or not (
                match := self._patterns[rule_index].match(text, start)
            ):
                continue
            last_match_ends[rule_index] = match.end()
            rule = self._rules[rule_index]
            group = match.re.groupindex.get("value", 0)
            if len(match[group]) >= rule.min_length and (
                rule.checksum is None or rule.checksum(match[group])
            ):
                spans.append(Span(rule.kind, *match.span(), *match.span(group)))
        return spans

    def redact(self, text: str, mask: str) -> str:
        """Replace each secret in ``text`` with ``mask``; overlapping secrets get a single mask."""
        parts, cursor = [], 0
        for start, end in sorted(
            (span.value_start, span.value_end) for span in self.spans(text)
        ):
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``(doc_id, spans)`` for each row of ``docs``, without a shuffle; ``spans`` is an array of `Span`.

    Texts are scanned in full, in linear time. A null or empty text has no spans. Spans of different kinds may overlap.
    Null ids and duplicate rows pass through, and other columns are ignored.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        for texts in batches:
            yield pa.array([scanner.spans(text.as_py()) for text in texts], _SPANS_TYPE)

    use_small_batches(docs.sparkSession)
    return docs.select("doc_id", scan(sanitize_text()).alias("spans"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Mask every secret in the ``text`` column of ``docs``, preserving all rows, null texts and other columns."""

    @arrow_udf("string")
    def redact_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)

        def redact_or_none(text: str) -> str | None:
            return (
                None if (redacted := scanner.redact(text, mask)) == text else redacted
            )

        for texts in batches:
            yield pa.array(
                [redact_or_none(text.as_py()) for text in texts], pa.string()
            )

    use_small_batches(docs.sparkSession)
    return docs.withColumn("text", coalesce(redact_batches(sanitize_text()), "text"))
