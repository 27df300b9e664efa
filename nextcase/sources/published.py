"""Publish job output for downstream consumers as plain directories or partitioned warehouse tables.

Unlike a `Table`, these outputs can be read without this library. Replacing one deletes nothing: previous versions
are retained alongside it, under a name that Spark and other readers ignore, until their owner removes them.
"""

import json
import re
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.types import StructType

from nextcase.sources.storage import Location

_MANIFEST = "_published.json"


class PublishedFolder:
    """A directory of data files with a manifest that records their schema and provenance metadata."""

    def __init__(
        self, location: Location, file_format: str = "parquet", **options: str | bool
    ):
        self.location = location
        self._format = file_format
        self._options = options

    def exists(self) -> bool:
        return (self.location / _MANIFEST).exists()

    def create(self, df: DataFrame, note: Mapping | None = None) -> None:
        df.write.format(self._format).options(**self._options).save(str(self.location))
        _write_manifest(self.location, df.schema, note)

    def replace(
        self, df: DataFrame, versions_dir: Location, note: Mapping | None = None
    ) -> None:
        """Stage ``df`` under ``versions_dir``, then swap it in and archive the current version there.

        Readers never see mixed versions, but the directory is missing between the two renames. Raises
        ``FileExistsError`` rather than moving data that this class did not publish.
        """
        self.check_replaceable()
        staged_folder = PublishedFolder(
            versions_dir / f"{uuid.uuid4().hex}.draft", self._format, **self._options
        )
        staged_folder.create(df, note)
        self.replace_by(staged_folder, versions_dir)

    def replace_by(
        self, staged_folder: "PublishedFolder", versions_dir: Location
    ) -> None:
        """Swap in an already written ``staged_folder``, archiving the current version as in `replace`."""
        self.check_replaceable()
        if self.location.exists():
            self.location.move_to(versions_dir / f"{uuid.uuid4().hex}.earlier")
        staged_folder.location.move_to(self.location)

    def check_replaceable(self) -> None:
        if self.location.exists() and not self.exists():
            raise FileExistsError(
                f"{self.location} holds something that was not published there by this library"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.format(self._format)
            .options(**self._options)
            .schema(self.schema())
            .load(str(self.location))
        )

    def schema(self) -> StructType:
        return StructType.fromJson(self._manifest()["schema"])

    def note(self) -> dict:
        return self._manifest()["note"]

    def _manifest(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been published at {self.location}")
        return json.loads((self.location / _MANIFEST).read_text())


def write_partitions(
    df: DataFrame,
    by: str,
    values: Sequence[str],
    location: Location,
    file_format: str,
    **options: str | bool,
) -> list[PublishedFolder]:
    """Write a partition under ``location`` for each of the ``values`` of column ``by``, in a single pass over ``df``.

    The partition column is dropped. Values with no rows get an empty partition.
    """
    # Partition by index, since values may be empty or differ only in case.
    indexed_df = df.where(col(by).isin(*values)).withColumn(
        by, array_position(lit(list(values)), col(by))
    )
    indexed_df.write.format(file_format).options(**options).partitionBy(by).save(
        str(location)
    )
    partitions = [
        PublishedFolder(location / f"{by}={index + 1}", file_format, **options)
        for index in range(len(values))
    ]
    empty_df = df.drop(by).limit(0)
    for partition in partitions:
        if partition.location.exists():
            _write_manifest(partition.location, empty_df.schema)
        else:
            partition.create(empty_df)
    return partitions


def _write_manifest(
    location: Location, schema: StructType, note: Mapping | None = None
) -> None:
    (location / _MANIFEST).create_text(
        json.dumps({"schema": schema.jsonValue(), "note": note or {}})
    )


class PublishedTable(ABC):
    """A Parquet table stored in ``folder`` and partitioned by market. Each write replaces an entire partition."""

    def __init__(self, spark: SparkSession, folder: str, market_column: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._column = market_column

    @abstractmethod
    def markets(self) -> list[str]:
        """List the published markets, including those with empty partitions."""

    @abstractmethod
    def write(self, df: DataFrame, market: str, note: Mapping | None = None) -> None:
        """Add or replace the partition for ``market`` and its ``note`` metadata. Blocks until the write completes."""

    def note(self, market: str) -> dict | None:
        """Return the metadata of the market's current partition, or None if the market is not published."""
        return self._partition(market).note() if market in self.markets() else None

    def read(self) -> DataFrame:
        """Read the table as an external consumer would, moving the market column to the front."""
        df = self._open()
        return df.select(df[-1], *(df[index] for index in range(len(df.columns) - 1)))

    @abstractmethod
    def _open(self) -> DataFrame: ...

    @abstractmethod
    def _partition(self, market: str) -> PublishedFolder: ...

    def _partition_name(self, market: str) -> str:
        if not market:
            raise ValueError("A partition can't be named after an empty market code")
        escaped = re.sub(
            r"[^0-9A-Za-z\x80-\U0010ffff]",
            lambda match: f"%{ord(match[0]):02X}",
            market,
        )
        return f"{self._column}={escaped}"


def open_published_table(
    spark: SparkSession, target: str, market_column: str, folder: str | None = None
) -> PublishedTable:
    """Open ``target`` as a path if it contains ``/``, or as a Spark catalog table name otherwise.

    A new catalog table is stored in ``folder``, which defaults to the standard table location in its database.
    """
    if "/" in target:
        return _FolderTable(spark, target, market_column)
    return _CatalogTable(spark, target, market_column, folder)


class _FolderTable(PublishedTable):
    """A path-based table, readable with ``spark.read.parquet(folder)``."""

    def markets(self) -> list[str]:
        prefix = f"{self._column}="
        return [
            unquote(name.removeprefix(prefix))
            for name in self.folder.names()
            if name.startswith(prefix)
        ]

    def write(self, df: DataFrame, market: str, note: Mapping | None = None) -> None:
        versions_dir = self.folder / "_versions" / self._partition_name(market)
        self._partition(market).replace(df.drop(self._column), versions_dir, note)

    def _open(self) -> DataFrame:
        if not (markets := self.markets()):
            raise FileNotFoundError(f"No market has been published at {self.folder}")
        schema = self._partition(markets[0]).schema().add(self._column, "string")
        return self.spark.read.schema(schema).parquet(str(self.folder))

    def _partition(self, market: str) -> PublishedFolder:
        return PublishedFolder(self.folder / self._partition_name(market))


class _CatalogTable(PublishedTable):
    """A catalog table, readable with ``spark.table(name)``. One ``ALTER TABLE`` points a partition at its new files."""

    def __init__(
        self, spark: SparkSession, name: str, market_column: str, folder: str | None
    ):
        if spark.catalog.tableExists(name):
            folder = _get_location(spark, f"TABLE EXTENDED {name}")
        elif folder is None:
            database, _, table = name.rpartition(".")
            folder = f"{_get_location(spark, f'DATABASE {database or spark.catalog.currentDatabase()}')}/{table.lower()}"
        super().__init__(spark, folder, market_column)
        self._name = name
        self._changing = threading.Lock()

    def markets(self) -> list[str]:
        if not self.spark.catalog.tableExists(self._name):
            return []
        return [
            unquote(row[0].partition("=")[2])
            for row in self.spark.sql(f"SHOW PARTITIONS {self._name}").collect()
        ]

    def write(self, df: DataFrame, market: str, note: Mapping | None = None) -> None:
        version_dir = (
            self.folder / "_versions" / self._partition_name(market) / uuid.uuid4().hex
        )
        df = df.drop(self._column)
        PublishedFolder(version_dir).create(df, note)
        with self._changing:
            columns_ddl = (
                df.withColumn(self._column, lit(market)).schema.toNullable().toDDL()
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._name} ({columns_ddl}) USING parquet "
                f"PARTITIONED BY (`{self._column}`) LOCATION {_sql_literal(self.folder)}"
            )
            alter_clause = (
                f"{self._clause(market)} SET"
                if market in self.markets()
                else f"ADD {self._clause(market)}"
            )
            self.spark.sql(
                f"ALTER TABLE {self._name} {alter_clause} LOCATION {_sql_literal(version_dir)}"
            )

    def _open(self) -> DataFrame:
        return self.spark.table(self._name)

    def _partition(self, market: str) -> PublishedFolder:
        location = _get_location(
            self.spark, f"TABLE EXTENDED {self._name} {self._clause(market)}"
        )
        return PublishedFolder(Location(self.spark, location))

    def _clause(self, market: str) -> str:
        return f"PARTITION (`{self._column}` = {_sql_literal(market)})"


def _get_location(spark: SparkSession, describe_target: str) -> str:
    return next(
        row[1]
        for row in spark.sql(f"DESCRIBE {describe_target}").collect()
        if row[0] == "Location"
    )


def _sql_literal(value: object) -> str:
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", str(value)) + "'"
