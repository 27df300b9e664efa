"""Column expressions for text sanitization and word splitting, shared by all corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    make_valid_utf8,
    replace,
    size,
    split,
    struct,
    transform,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into the matches of `WORD_PATTERN`. Splitting on single spaces is faster than regex extraction."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def word_count(text: Column) -> Column:
    return size(split_words(text)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` with ``value`` evaluated once, even if ``func`` uses it for every element of an array."""
    return transform(array(value), lambda bound: func(bound))[0]


def nest_input_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and select ``columns`` alongside it, avoiding name collisions."""
    return docs.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items())
    )
