"""Synthetic text and the edge-case documents that every operator must handle."""

import random

from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CLASHING_NAMES = "row digest content node host size draw copies kept score spans ids start weight _salt a.b".split()


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate random words with little overlap between seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def random_text(seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


EDGE_CASE_DOCUMENTS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c ", "a"),
    (9004, "one", ""),
    (None, random_text(9005, 60), "a"),
    (None, random_text(9006, 60), None),
    (9007, random_text(9007, 70), "b"),
    (9007, random_text(9007, 70), "b"),
    (9008, random_text(9008, 55), "b"),
    (9008, random_text(9009, 65), "a"),
    (
        -(2**63),
        f"😀 no\xa0break \x00 \x1c 漢字 e\u0301 {random_text(9010, 50)}\r\n",
        "😀",
    ),
    (2**63 - 1, random_text(9011, 40_000), "\uffff"),
    (9012, "x" * 5_000, "b"),
]


def make_documents_df(spark, rows):
    """Build a three-partition DataFrame of (doc_id, text, source) rows, with extra columns to test name collisions."""
    extra_columns = [lit("extra").alias(name) for name in CLASHING_NAMES]
    return (
        make_df(spark, DOCUMENT_SCHEMA, rows)
        .repartition(3, "doc_id")
        .select("*", *extra_columns)
    )


def make_document_rows(texts, source="a"):
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]
