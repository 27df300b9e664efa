"""Parse sales extracts: unquoted, delimited text files with market, store, product and quantity fields.

Each record includes its ``raw`` text and a ``fault`` column, which is null for valid records. Batch loads, streams
and audits share a custom line parser, because Spark's CSV reader drops blank lines and alters special characters.
"""

import codecs
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    decode,
    get,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_count,
    sha2,
    size,
    split,
    struct,
    when,
)

from nextcase.functions.columns import total
from nextcase.operators.joins import lookup_join
from nextcase.session import cut_lineage, materialize_to_parquet
from nextcase.sources.object_store import ObjectStore

WRONG_WIDTH = "wrong width"
BAD_QUANTITY = "bad quantity"

_FIELDS = ("market", "store", "product", "quantity")

# Stricter than Spark's numeric cast, which also accepts 1e3, NaN and " 5".
_PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


@dataclass(frozen=True)
class ExtractFormat:
    """File format options for a distributor's extracts. Empty fields and ``null_marker`` are parsed as null."""

    separator: str = "|"
    header: bool = True
    null_marker: str = "NA"
    encoding: str = "UTF-8"

    def __post_init__(self):
        if not self.separator or "\n".encode(self.encoding) != b"\n":
            raise ValueError(
                f"Extracts need a separator, and an encoding in which a line feed is one byte: {self}"
            )


def read_extracts(
    object_store: ObjectStore, extract_format: ExtractFormat = ExtractFormat()
) -> DataFrame:
    """Read all files and parse them with `extract_records`. Large files are split across tasks."""
    return extract_records(object_store.read_lines(), extract_format)


def stream_extracts(object_store: ObjectStore, **options: str) -> DataFrame:
    """Stream lines from files as they arrive, passing ``options`` to Spark's file stream source."""
    # By default, the source ignores files more than a week older than the newest file.
    return object_store.stream_lines(**{"maxFileAge": "36500d", **options})


def extract_records(
    lines_df: DataFrame, extract_format: ExtractFormat = ExtractFormat()
) -> DataFrame:
    """Parse lines into records and materialize them. ``lines_df`` must contain complete files, still in read order.

    The ``position`` column increases monotonically within each file.
    """
    position = struct("split_start", monotonically_increasing_id().alias("row"))
    lines_df = materialize_to_parquet(lines_df.withColumn("position", position))
    # Without a trailing LF, counting one LF per line gives file_size + 1, or file_size - 2 with a 3-byte BOM.
    missing_trailing_newline = (F.sum(length("content") + 1) - F.max("file_size")).isin(
        1, -2
    )
    boundary_aggs = F.min("position").alias("_first"), when(
        missing_trailing_newline, F.max("position")
    ).alias("_unended")
    file_bounds_df = cut_lineage(lines_df.groupBy("object_key").agg(*boundary_aggs))
    is_utf8 = codecs.lookup(extract_format.encoding).name == "utf-8"
    text = (
        make_valid_utf8(col("content").cast("string"))
        if is_utf8
        else decode("content", extract_format.encoding)
    )
    is_first = col("position") == col("_first")
    has_newline = ~col("position").eqNullSafe(col("_unended"))
    parsed_df = _parse_lines(
        lookup_join(lines_df, file_bounds_df, ["object_key"]),
        text,
        is_first,
        has_newline,
        extract_format,
    )
    # Materialize before filtering, or predicate pushdown would inline the whole parser for each field a filter uses.
    parsed_df = materialize_to_parquet(
        parsed_df.select(
            "object_key",
            "uploaded_at",
            "position",
            "raw",
            *_FIELDS,
            "fault",
            "_is_record",
        )
    )
    return parsed_df.where("_is_record").drop("_is_record")


def with_upload_times(records_df: DataFrame, uploads_df: DataFrame | None) -> DataFrame:
    """Override ``uploaded_at`` from ``uploads_df``, if given, since copied files have unreliable modification times."""
    if uploads_df is None:
        return records_df
    return lookup_join(
        records_df.drop("uploaded_at"),
        uploads_df.select("object_key", "uploaded_at"),
        ["object_key"],
    )


def audit_extracts(
    archive_df: DataFrame, extract_format: ExtractFormat = ExtractFormat()
) -> DataFrame:
    """Summarize each archived file: valid and invalid record counts, total cases, and ``copy_of`` for duplicates."""
    lines_df = archive_df.select(
        "object_key",
        "uploaded_at",
        sha2("body", 256).alias("_digest"),
        regexp_count("body", lit("\n")).alias("_endings"),
        split("body", "\n").alias("_lines"),
    ).select(
        "object_key",
        "uploaded_at",
        "_digest",
        "_endings",
        posexplode("_lines").alias("_line", "_text"),
    )
    is_record = col("_is_record")
    parse_error = col("fault")
    file_stats_df = cut_lineage(
        _parse_lines(
            lines_df,
            col("_text"),
            col("_line") == 0,
            col("_line") < col("_endings"),
            extract_format,
        )
        .groupBy("object_key", "uploaded_at", "_digest")
        .agg(
            count_if(is_record).alias("records"),
            count_if(is_record & (parse_error == WRONG_WIDTH)).alias("wrong_width"),
            count_if(is_record & (parse_error == BAD_QUANTITY)).alias("bad_quantity"),
            count_if(is_record & parse_error.isNull()).alias("accepted"),
            total(when(is_record & parse_error.isNull(), col("quantity"))).alias(
                "quantity"
            ),
        )
    )
    originals_df = file_stats_df.groupBy("_digest").agg(
        F.min(struct("uploaded_at", "object_key"))["object_key"].alias("_first")
    )
    return (
        lookup_join(file_stats_df, originals_df, ["_digest"])
        .withColumn("copy_of", nullif("_first", "object_key"))
        .drop("uploaded_at", "_digest", "_first")
    )


def _parse_lines(
    lines_df: DataFrame,
    text: Column,
    is_first: Column,
    has_newline: Column,
    extract_format: ExtractFormat,
) -> DataFrame:
    """Add ``raw``, the typed fields, ``fault`` and ``_is_record``. A trailing CR is stripped only as part of a CRLF."""
    raw = when(
        has_newline & text.endswith("\r"), left(text, length(text) - 1)
    ).otherwise(text)
    fields = {name: get("_fields", index) for index, name in enumerate(_FIELDS)}
    quantity = col("quantity")
    parse_error = when(size("_fields") != len(_FIELDS), WRONG_WIDTH).when(
        ~quantity.rlike(_PLAIN_DECIMAL), BAD_QUANTITY
    )
    return (
        lines_df.withColumn("raw", raw)
        .withColumn("_fields", split("raw", re.escape(extract_format.separator)))
        .withColumns(
            {
                name: when(~field.isin("", extract_format.null_marker), field)
                for name, field in fields.items()
            }
        )
        .withColumn("fault", parse_error)
        .withColumn(
            "quantity", when(col("fault").isNull(), quantity.try_cast("double"))
        )
        .withColumn(
            "_is_record", (col("raw") != "") & ~(is_first & extract_format.header)
        )
    )
