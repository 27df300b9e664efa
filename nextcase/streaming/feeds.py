"""Shared streaming utilities: file sources, checkpointing and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from nextcase.session import cut_lineage, session_settings

# The streaming state holds every ID seen so far, so use RocksDB to keep it off the heap.
# Values already set on the session take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Estimated cost of opening a file when packing files into tasks. Spark's 4 MB default fits few small files per task.
_FILE_OPEN_COST = "256k"


class FeedJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``folder``.

    After a failure, Spark replays the same micro-batch with the same batch ID. Each write is tagged
    with that ID and applied exactly once, so no data is lost or double-counted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, for which Spark keeps state across micro-batches."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, tag: str) -> None:
        """Write the changes from one micro-batch. Must be idempotent for a given ``tag``."""

    def start(
        self,
        stream: DataFrame,
        state_partitions: int | None = None,
        **trigger: str | bool,
    ) -> StreamingQuery:
        """Start the query in the background, with an optional trigger such as ``processingTime="10 minutes"``.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first start.
        """
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._take)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_DEFAULTS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = state_partitions
        with session_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame, state_partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        # By default, Spark would launch one task per file to list a backlog of small files.
        parallelism = self.spark.sparkContext.defaultParallelism
        settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
            "spark.sql.files.openCostInBytes": self.spark.conf.get(
                "spark.sql.files.openCostInBytes", _FILE_OPEN_COST
            ),
        }
        with session_settings(self.spark, settings):
            self.start(stream, state_partitions, availableNow=True).awaitTermination()

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that state is updated once, however often the batch is read. The union
        # rebinds it to the job's session, because the stream's session has adaptive query execution disabled.
        self.apply(
            empty_dataframe(self.spark, batch.schema).unionByName(cut_lineage(batch)),
            f"batch-{batch_id}",
        )


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream by ``id_col``, keeping the first row seen for each ID."""
    return deduplicate_within_batches(stream, id_col).dropDuplicates([id_col])


def deduplicate_within_batches(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate each Arrow batch by ``id_col``, without a shuffle.

    Spark does no map-side deduplication on streams, so it would shuffle every duplicate of a row to the same task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_ids = (
                batch[id_col]
                .dictionary_encode(null_encoding="encode")
                .indices.to_numpy()
            )
            yield batch.take(np.unique(encoded_ids, return_index=True)[1])

    return stream.mapInArrow(deduplicate, stream.schema)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_feed(
    spark: SparkSession, folder: str, schema: StructType | str, **options: str | int
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``. Use ``maxBytesPerTrigger`` to limit the batch size."""
    return (
        spark.readStream.schema(schema)
        .options(**{"maxFileAge": "36500d", **options})
        .parquet(str(folder))
    )


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_splits: int = 3
) -> Iterator[DataFrame]:
    """Split an archived feed into ``num_splits`` equal intervals of ``arrival_col``, for replay in order."""
    arrival_us = unix_micros(col(arrival_col).cast("timestamp"))
    min_us, max_us = (
        value or 0 for value in df.agg(F.min(arrival_us), F.max(arrival_us)).first()
    )
    interval_us = (max_us - min_us) // num_splits + 1
    for start_us in range(min_us, min_us + num_splits * interval_us, interval_us):
        yield df.where(
            coalesce(arrival_us, lit(min_us)).between(
                start_us, start_us + interval_us - 1
            )
        )
