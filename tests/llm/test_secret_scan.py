"""Tests for secret detection and redaction. All keys, tokens, passwords and account numbers are fake."""

import hashlib
import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextcase.llm.secret_scan import (
    BASE_RULES,
    RULES,
    Scanner,
    find_secrets,
    redact_secrets,
)
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents_df

FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "ſecret",
        "secret",
        "toKen",
        "token",
        "api_key",
        "APIKEY",
        "AKIA",
        "akia",
    ),
    *(
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        ".",
        "İ",
        "😀",
        "abc",
        "0123456789ab",
        "ABCD1234",
        "g",
    ),
]


def encode_in_base(number: int, alphabet: str, length: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** position % len(alphabet)]
        for position in reversed(range(length))
    )


def token_with_crc(body: str) -> str:
    base62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return f"npm_{body}{encode_in_base(zlib.crc32(body.encode()), base62, 6)}"


def wallet_key() -> str:
    base58 = "".join(sorted(set(string.digits + string.ascii_letters) - set("0OIl")))
    payload = bytes.fromhex("0488ade4") + bytes(74)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_in_base(int.from_bytes(payload + checksum), base58, 111)


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(
        st.sampled_from(FRAGMENTS + ["token=", "0123456789ab" * 2, "ABCD1234" * 2]),
        max_size=16,
    ).map("".join)
)
def test_anchored_patterns_match_brute_force_scan(text):
    actual = [
        f"{span.kind}:{span.start}:{span.end}"
        for span in Scanner(BASE_RULES).spans(text)
    ]
    assert actual == brute_force.find_base_secrets(text)


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("checked_token", token_with_crc("MadeUp" * 5)),
        ("wallet_key", wallet_key()),
        ("card", "4111111111111111"),
        ("card", "4111-1111-1111-1111"),
        ("iban", "GB82WEST12345698765432"),
    ],
)
def test_detects_secret_only_with_valid_checksum(kind, secret):
    scanner, end = Scanner(RULES), 2 + len(secret)
    assert scanner.spans(f"😀 {secret}.") == [(kind, 2, end, 2, end)]
    assert scanner.spans(secret[:-1] + ("7" if secret[-1] != "7" else "8")) == []


def test_redacts_private_key_from_header_to_footer():
    header, footer = (
        f"-----{marker} MADE UP PRIVATE KEY-----" for marker in ("BEGIN", "END")
    )
    assert (
        Scanner(RULES).redact(f"a {header}\nnot-a-key\n{footer} b {header}", "*")
        == f"a * b {header}"
    )


@pytest.mark.parametrize(
    "unit", ["token=", "token ", "AKIA", "f", "1 ", "-----BEGIN PRIVATE KEY-----"]
)
def test_scans_repeated_keywords_in_linear_time(unit):
    assert len(Scanner(RULES).spans(unit * 100_000)) <= 1


def test_finds_and_redacts_secrets_at_end_of_long_text_without_other_changes(spark):
    filler = "é " * 200_000
    hex_secret = "0123456789abcdef" * 2
    docs_df = make_documents_df(
        spark,
        [
            (1, f'{filler}token = "{hex_secret}" {hex_secret}', "a"),
            *EDGE_CASE_DOCUMENTS,
        ],
    )
    spans_df = find_secrets(docs_df).selectExpr("doc_id", "spans.kind", "spans.start")
    clean_rows = [(doc_id, [], []) for doc_id, _, _ in EDGE_CASE_DOCUMENTS]
    assert_same_rows(
        spans_df,
        [(1, ["assign", "hex", "hex"], [400_000, 400_009, 400_043]), *clean_rows],
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected_row = (1, f'{filler}token = "[REDACTED]" [REDACTED]', "a")
    assert_same_rows(
        redacted_df.select("doc_id", "text", "source"),
        [expected_row, *EDGE_CASE_DOCUMENTS],
    )
