"""Streaming job that serves recommendation requests from the sales team."""

from pyspark.sql import DataFrame, SparkSession

from nextcase.operators.model import FactorModel
from nextcase.operators.offers import recommend_for_requests, to_parallel_lists
from nextcase.sources.tables import Table
from nextcase.streaming.feeds import FeedJob, deduplicate_stream


class RequestResponder(FeedJob):
    """Appends exactly one row to ``answers`` per ``request_id``, even for duplicate or late requests.

    Every batch scans ``purchases`` once, so materialize it first if it is expensive to compute.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: FactorModel,
        purchases: DataFrame,
        catalog: DataFrame,
    ):
        super().__init__(spark, folder)
        self.answers = Table(spark, f"{folder}/answers")
        self._model = model
        self._bought = purchases
        self._catalog = catalog

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream, "request_id")

    def apply(self, batch: DataFrame, tag: str) -> None:
        if tag in self.answers.parts():
            return
        responses = recommend_for_requests(
            batch, self._model, self._bought, self._catalog
        )
        self.answers.write(
            to_parallel_lists(responses.select("request_id", "known", "offers")), tag
        )
