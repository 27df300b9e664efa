"""Streaming ingestion of the sales extracts that distributors upload."""

from pyspark.sql import DataFrame, SparkSession

from nextcase.jobs.intake import set_aside_faults
from nextcase.operators.deliveries import CELL_KEYS
from nextcase.operators.joins import KeyFilter
from nextcase.operators.restatements import (
    merge_restatements,
    get_latest_restatements,
    flag_incomplete_records,
)
from nextcase.session import materialize_to_parquet
from nextcase.sources.extracts import ExtractFormat, extract_records, with_upload_times
from nextcase.sources.tables import KeyedTable, Table
from nextcase.streaming.feeds import FeedJob, empty_dataframe

_TOTALS_SCHEMA = (
    "market string, store string, product string, "
    "quantity double, uploaded_at timestamp_ntz, source_key string, restatements long"
)


class ExtractIngest(FeedJob):
    """Maintains each cell's latest restated quantity in ``totals``, from the output of `stream_extracts`.

    A late-arriving older file is counted but does not overwrite newer quantities. Invalid records go to
    ``quarantine``. ``uploads`` optionally supplies upload times that override the files' own timestamps.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        uploads: DataFrame | None = None,
        extract_format: ExtractFormat = ExtractFormat(),
    ):
        super().__init__(spark, folder)
        self.totals = KeyedTable(spark, f"{folder}/totals", CELL_KEYS)
        self.quarantine = Table(spark, f"{folder}/quarantine")
        self._uploads = uploads
        self._layout = extract_format
        if not self.totals.exists():
            self.totals.replace(empty_dataframe(spark, _TOTALS_SCHEMA))

    def apply(self, batch: DataFrame, tag: str) -> None:
        if self.totals.has(tag):
            return
        valid = set_aside_faults(
            flag_incomplete_records(extract_records(batch, self._layout)),
            self.quarantine,
            tag,
        )
        latest = materialize_to_parquet(
            get_latest_restatements(with_upload_times(valid, self._uploads))
        )
        self.totals.upsert(
            merge_restatements(self.totals.read(KeyFilter(latest, CELL_KEYS)), latest),
            tag,
        )
