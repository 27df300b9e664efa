"""Read and write files by key under a root path, such as a bucket. Credentials come from the Spark session."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    lit,
    nullif,
    regexp_replace,
    replace,
    substr,
    substring_index,
    try_url_decode,
)
from pyspark.sql.types import StructType

from nextcase.sources.published import PublishedFolder, write_partitions
from nextcase.sources.storage import Location

# Characters that are valid in object keys but break Spark's file discovery. They are percent-encoded in file names.
_UNSAFE_IN_NAMES = re.compile(r"[%:*?\[\]{}\\\x00-\x1f]|(?<![^/])[._/]|/\Z")


class ObjectStore:
    """Key-based file access on any Spark-supported file system. A file's key is its path relative to the root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Location(spark, root)

    def read_csv(
        self, schema: StructType | str | None, key: str = "", **options: str | bool
    ) -> DataFrame:
        """Read the CSV file at ``key``, or all files under it, using Spark's CSV options.

        Each record includes its file's ``object_key`` and ``uploaded_at``, and the ``split_start``
        offset of its input split. If ``schema`` is None, the options determine the columns.
        """
        reader = self.spark.read.options(recursiveFileLookup=True, **options)
        return self._with_origin(reader.csv(str(self._root / key), schema))

    def read_files(self, key: str = "") -> DataFrame:
        """Read each file as one row of binary ``content``, with the same metadata columns as `read_csv`."""
        files_df = self.spark.read.text(
            str(self._root / key), wholetext=True, recursiveFileLookup=True
        )
        return _as_bytes(self._with_origin(files_df))

    def read_lines(self, key: str = "") -> DataFrame:
        """Like `read_files`, but return one row per line, without its LF. Empty lines are kept; large files are split."""
        lines_df = self.spark.read.text(
            str(self._root / key), lineSep="\n", recursiveFileLookup=True
        )
        return _as_bytes(self._with_origin(lines_df, "file_size"))

    def stream_lines(self, **options: str | bool) -> DataFrame:
        """Stream lines from files as they arrive under the root, with the same schema as `read_lines`."""
        reader = self.spark.readStream.options(
            lineSep="\n", recursiveFileLookup=True, **options
        )
        return _as_bytes(self._with_origin(reader.text(str(self._root)), "file_size"))

    def export(
        self,
        df: DataFrame,
        key: str | None,
        file_format: str = "parquet",
        **options: str | bool,
    ) -> str:
        """Export ``df`` to ``key``, replacing spaces in the key with hyphens, and return the normalized key.

        The target is a plain directory containing only this export. Previous exports move to ``_versions`` in the root.
        """
        key = validate_export_key(key)
        PublishedFolder(self._root / key, file_format, **options).replace(
            df, self._root / "_versions" / key
        )
        return key

    def export_slices(
        self,
        df: DataFrame,
        by: str,
        keys_by_value: Mapping[str, str],
        file_format: str = "parquet",
        **options: str | bool,
    ) -> list[str]:
        """Partition ``df`` by the string column ``by`` and `export` each value in ``keys_by_value``, in a single pass.

        The partition column is dropped. All partitions are staged before any target is replaced.
        """
        target_keys = [validate_export_key(key) for key in keys_by_value.values()]
        if len(set(target_keys)) < len(target_keys):
            raise ValueError(f"Each slice needs a key of its own, got {target_keys}")
        folders = [
            PublishedFolder(self._root / key, file_format, **options)
            for key in target_keys
        ]
        for folder in folders:
            folder.check_replaceable()
        versions_dir = self._root / "_versions"
        if keys_by_value:
            staged_folders = write_partitions(
                df,
                by,
                list(keys_by_value),
                versions_dir / f"{uuid.uuid4().hex}.drafts",
                file_format,
                **options,
            )
            for key, folder, staged_folder in zip(target_keys, folders, staged_folders):
                folder.replace_by(staged_folder, versions_dir / key)
        return target_keys

    def read_export(
        self, key: str, file_format: str = "parquet", **options: str | bool
    ) -> DataFrame:
        """Read the latest export at ``key``, adding the normalized key as an ``object_key`` column."""
        df = PublishedFolder(
            self._root / validate_export_key(key), file_format, **options
        ).read(self.spark)
        return df.select(lit(validate_export_key(key)).alias("object_key"), "*")

    def restore(self, archive_df: DataFrame) -> None:
        """Write each row's ``body`` to the file named by ``object_key``. The writes run on the executors."""
        self._root.make_folder()
        root_uri = re.sub(r"^s3[an]:", "s3:", self._root.uri)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(root_uri)
            for batch in batches:
                for key, body in zip(batch["object_key"].to_pylist(), batch["body"]):
                    path = posixpath.join(
                        root,
                        _UNSAFE_IN_NAMES.sub(
                            lambda match: f"%{ord(match[0]):02X}", key
                        ),
                    )
                    fs.create_dir(posixpath.dirname(path))
                    with fs.open_output_stream(path, compression=None) as file:
                        file.write(body.as_buffer())
                yield batch.select(["object_key"])

        files_df = archive_df.select("object_key", col("body").cast("binary"))
        files_df.mapInArrow(write_files, "object_key string").count()

    def _with_origin(self, df: DataFrame, *extra_metadata_fields: str) -> DataFrame:
        return df.select(
            self._key_of(col("_metadata.file_path")).alias("object_key"),
            convert_timezone(
                None, lit("UTC"), col("_metadata.file_modification_time")
            ).alias("uploaded_at"),
            col("_metadata.file_block_start").alias("split_start"),
            *(f"_metadata.{name}" for name in extra_metadata_fields),
            "*",
        )

    def _key_of(self, file_uri: Column) -> Column:
        """Return the file's path relative to the root, or its name if the root is the file itself."""
        path = _percent_decode(regexp_replace(file_uri, r"^[^/]*(//[^/]*)?", ""))
        root = unquote(urlsplit(self._root.uri).path).rstrip("/")
        relative_path = nullif(substr(path, lit(len(root) + 2)), lit(""))
        return _percent_decode(coalesce(relative_path, substring_index(path, "/", -1)))


def validate_export_key(key: str | None) -> str:
    """Check that ``key`` is non-empty and stays under the root, and return it with spaces replaced by hyphens."""
    if not key or any(segment in ("", ".", "..") for segment in key.split("/")):
        raise ValueError(f"An export needs a key below the root, got {key!r}")
    return key.replace(" ", "-")


def _as_bytes(text_df: DataFrame) -> DataFrame:
    return text_df.withColumn("content", col("value").cast("binary")).drop("value")


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
