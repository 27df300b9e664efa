"""Versioned, directory-backed tables with atomic appends and replacements.

Each write goes to a new numbered subdirectory, such as ``00000002.AL``, and is committed by creating its
schema file. Files are never overwritten or deleted, so readers of an earlier snapshot are unaffected
and an interrupted write leaves the table unchanged. Only one process may write to a table at a time.
"""

import json
import re
import threading
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, desc, left, lit, regexp_replace
from pyspark.sql.types import StructType

from nextcase.operators.fingerprints import short_digest
from nextcase.operators.joins import KeyFilter
from nextcase.operators.ranking import top_per_group
from nextcase.sources.storage import Location

_SCHEMA_FILE = "_schema.json"
_METADATA_FILE = "_note.json"
_WRITE_NAME_PATTERN = re.compile(r"(\d{8})\.(.*)")


class Table:
    """A table made up of named parts, each of which resolves to its latest committed write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        **options: str | bool,
    ):
        self.spark = spark
        self.path = str(path)
        self._format = file_format
        self._options = options
        self._schemas: dict[str, StructType] = {}
        self._numbering = threading.Lock()
        self._last_number = 0

    def parts(self) -> list[str]:
        """List the names of the committed parts in the order they were first written."""
        return list(self._folders())

    def write(
        self,
        df: DataFrame,
        part: str = "all",
        partition_by: Sequence[str] = (),
        note: Mapping | None = None,
    ) -> None:
        """Add or replace only ``part``, storing ``note`` as JSON metadata. Blocks until the write is committed."""
        with self._numbering:
            self._last_number = (
                max([self._last_number, *(int(match[1]) for match in self._writes())])
                + 1
            )
            folder = f"{self._last_number:08d}.{quote(part, safe='')}"
        writer = df.write.format(self._format).options(**self._options)
        (writer.partitionBy(*partition_by) if partition_by else writer).save(
            f"{self.path}/{folder}"
        )
        if note:
            Location(self.spark, f"{self.path}/{folder}/{_METADATA_FILE}").create_text(
                json.dumps(note)
            )
        self._schema_file(folder).create_text(df.schema.json())
        self._schemas[folder] = df.schema

    def read(self, *parts: str) -> DataFrame:
        """Read the given parts, or all parts if none are specified."""
        folders = self._folders()
        missing_parts = [part for part in parts if part not in folders]
        if missing_parts or not folders:
            raise FileNotFoundError(
                f"{self.path} has no finished {missing_parts or 'write'}"
            )
        selected_folders = [folders[part] for part in parts or folders]
        reader = (
            self.spark.read.format(self._format)
            .options(**self._options)
            .schema(self._schemas[selected_folders[-1]])
        )
        return reader.load([f"{self.path}/{folder}" for folder in selected_folders])

    def notes(self) -> dict[str, dict]:
        """Return the metadata of each committed part, with an empty dict for parts that have none."""
        metadata_files = {
            part: Location(self.spark, f"{self.path}/{folder}/{_METADATA_FILE}")
            for part, folder in self._folders().items()
        }
        return {
            part: json.loads(file.read_text()) if file.exists() else {}
            for part, file in metadata_files.items()
        }

    def unused_folders(self, obsolete_parts: Sequence[str] = ()) -> list[str]:
        """List directories that are safe to delete between runs: superseded or uncommitted writes and ``obsolete_parts``."""
        active_folders = {
            folder
            for part, folder in self._folders().items()
            if part not in obsolete_parts
        }
        return [
            f"{self.path}/{match[0]}"
            for match in self._writes()
            if match[0] not in active_folders
        ]

    def _writes(self) -> list[re.Match]:
        return [
            match
            for name in Location(self.spark, self.path).names()
            if (match := _WRITE_NAME_PATTERN.fullmatch(name))
        ]

    def _folders(self) -> dict[str, str]:
        return {
            unquote(match[2]): match[0]
            for match in self._writes()
            if self._is_finished(match[0])
        }

    def _is_finished(self, folder: str) -> bool:
        if (
            folder not in self._schemas
            and (schema_file := self._schema_file(folder)).exists()
        ):
            self._schemas[folder] = StructType.fromJson(
                json.loads(schema_file.read_text())
            )
        return folder in self._schemas

    def _schema_file(self, folder: str) -> Location:
        return Location(self.spark, f"{self.path}/{folder}/{_SCHEMA_FILE}")


class MarketTable:
    """A table partitioned by market, so single-market reads benefit from partition pruning."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path)

    def parts(self) -> list[str]:
        return self._table.parts()

    def notes(self) -> dict[str, dict]:
        return self._table.notes()

    def write(
        self, df: DataFrame, part: str = "all", note: Mapping | None = None
    ) -> None:
        df = df.withColumn("market_folder", _folder_name(col("market")))
        self._table.write(df, part, ["market_folder"], note)

    def read(self, market: str | None = None) -> DataFrame:
        """Read one market, or all markets if ``market`` is None."""
        df = reduce(
            DataFrame.unionByName,
            [self._table.read(part) for part in self.parts() or ["all"]],
        )
        if market is not None:
            df = df.where(
                (col("market_folder") == _folder_name(lit(market)))
                & (col("market") == market)
            )
        return df.drop("market_folder")


class KeyedTable:
    """A merge-on-read table with one row per key, where upsert cost scales with the number of changed rows.

    Upserts are stored as change sets alongside a base snapshot and merged at read time. Once
    ``most_changes`` change sets accumulate, they are compacted into a new base snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        most_changes: int = 16,
    ):
        self.keys = list(keys)
        self._table = Table(spark, path)
        self._most_changes = most_changes

    def exists(self) -> bool:
        return bool(self._table.parts())

    def has(self, tag: str) -> bool:
        """Return whether the upsert with this tag has been committed."""
        return _change_part_name(tag) in self._table.parts()

    def replace(self, df: DataFrame) -> None:
        """Replace the entire table by writing ``df`` as a new base snapshot."""
        self._table.write(df, f"base-{uuid.uuid4().hex}", note={"keys": self.keys})

    def upsert(
        self, df: DataFrame, tag: str | None = None, remove_where: Column | None = None
    ) -> None:
        """Atomically upsert ``df``, deleting the keys of rows that match ``remove_where``.

        An upsert whose ``tag`` is already committed is a no-op, so retries are idempotent.
        """
        parts = self._table.parts()
        part = _change_part_name(tag or uuid.uuid4().hex)
        if part in parts:
            return
        is_tombstone = lit(False) if remove_where is None else remove_where
        change_no = len(_current(parts)[1]) + 1
        changes_df = df.withColumns(
            {"_removed": is_tombstone, "_change_no": lit(change_no)}
        )
        self._table.write(changes_df, part, note=None if parts else {"keys": self.keys})
        if change_no >= self._most_changes:
            self.replace(self.read())

    def upserted(self, tag: str) -> DataFrame:
        """Return the rows inserted or updated by the upsert with this tag."""
        return _drop_tombstones(self._table.read(_change_part_name(tag)))

    def read(
        self, key_filter: KeyFilter | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding the upsert tagged ``before``, applying any ``key_filter``."""
        base_part, change_parts = self._parts_before(before)

        def read_parts(*parts: str) -> DataFrame:
            df = self._table.read(*parts)
            return df if key_filter is None else key_filter.narrow(df)

        if not change_parts:
            return read_parts(base_part or "base")
        changes_df = read_parts(*change_parts)
        latest_df = (
            top_per_group(changes_df, self.keys, [desc("_change_no")], 1, "_age")
            if change_parts[1:]
            else changes_df
        )
        if base_part is None:
            return _drop_tombstones(latest_df)
        return _drop_tombstones(latest_df).unionByName(
            read_parts(base_part).join(changes_df, self.keys, "left_anti")
        )

    def versions(self, before: str | None = None) -> DataFrame:
        """Return all row versions that `read` would merge, saving a shuffle for callers that already group by key.

        The current row for a key has the highest ``version``. If that row is marked ``removed``, the key is deleted.
        """
        base_part, change_parts = self._parts_before(before)
        dfs = [self._table.read(*change_parts)] if change_parts else []
        if base_part or not change_parts:
            base_defaults = {"_removed": lit(False), "_change_no": lit(0)}
            dfs.append(self._table.read(base_part or "base").withColumns(base_defaults))
        return reduce(DataFrame.unionByName, dfs).withColumnsRenamed(
            {"_removed": "removed", "_change_no": "version"}
        )

    def unused_folders(self) -> list[str]:
        """List directories that are safe to delete between runs. The previous base snapshot is kept for batch retries."""
        parts = self._table.parts()
        base_indices = _base_positions(parts)
        return self._table.unused_folders(
            parts[: base_indices[-2]] if base_indices[1:] else []
        )

    def _parts_before(self, tag: str | None) -> tuple[str | None, Sequence[str]]:
        parts = self._table.parts()
        if tag is not None and _change_part_name(tag) in parts:
            parts = parts[: parts.index(_change_part_name(tag))]
        return _current(parts)


def read_versioned(spark: SparkSession, path: str) -> DataFrame | None:
    """Detect the table type at ``path`` and read its current snapshot. Return None if it is not a versioned table."""
    table = Table(spark, path)
    if not (metadata_by_part := table.notes()):
        return None
    if keys := next(
        (
            metadata["keys"]
            for metadata in metadata_by_part.values()
            if "keys" in metadata
        ),
        None,
    ):
        return KeyedTable(spark, path, keys).read()
    is_market_table = (
        "market_folder" in table.read(next(iter(metadata_by_part))).columns
    )
    return MarketTable(spark, path).read() if is_market_table else table.read()


def market_folder(market: str) -> str:
    """Build a readable, unique directory name from the sanitized market code and a hash suffix."""
    return (
        f"market-{re.sub(r'[^0-9A-Za-z]', '_', market[:32])}-{short_digest(market)[:8]}"
    )


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.where(~col("_removed")).drop("_removed", "_change_no", "_age")


def _change_part_name(tag: str) -> str:
    return f"change-{tag}"


def _base_positions(parts: Sequence[str]) -> list[int]:
    return [index for index, part in enumerate(parts) if part.startswith("base-")]


def _current(parts: Sequence[str]) -> tuple[str | None, Sequence[str]]:
    """Return the latest base part, if any, and the change parts written after it."""
    base_indices = _base_positions(parts)
    return (
        (parts[base_indices[-1]], parts[base_indices[-1] + 1 :])
        if base_indices
        else (None, parts)
    )


def _folder_name(market: Column) -> Column:
    """Build a short, path-safe partition value. Sanitized codes may collide, but rows retain the original code."""
    return concat(
        lit("m-"),
        regexp_replace(left(market.cast("string"), lit(32)), r"[^0-9A-Za-z]", "_"),
    )
