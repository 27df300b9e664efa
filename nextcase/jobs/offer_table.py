"""A published table of each store's top offers, maintained with incremental upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    nullifzero,
    sequence,
    sort_array,
    struct,
    try_element_at,
)

from nextcase.operators.deliveries import CELL_KEYS, STORE_KEYS
from nextcase.operators.joins import KeyFilter
from nextcase.operators.model import FactorModel
from nextcase.operators.offers import top_products
from nextcase.sources.tables import KeyedTable

_OFFER_KEYS = (*STORE_KEYS, "rank")


class OfferTable:
    """Top offers per store, with columns market, store, rank, product, prediction and ``previous_rank``.

    ``previous_rank`` is the product's rank before the store's offers last changed.
    """

    def __init__(self, spark: SparkSession, path: str, n: int = 5):
        self._table = KeyedTable(spark, path, _OFFER_KEYS)
        self._n = n

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return self._table.read()

    def publish(self, model: FactorModel, purchases: DataFrame) -> None:
        """Overwrite the table with the offers for all stores."""
        self._table.replace(
            top_products(model, purchases, self._n).withColumn(
                "previous_rank", col("rank")
            )
        )

    def withdraw_delivered(
        self, model: FactorModel, purchases: DataFrame, deliveries: DataFrame
    ) -> None:
        """Re-rank offers only for stores that received a product currently offered to them.

        ``deliveries`` must contain all store-product pairs delivered since the period covered by ``purchases``.
        """
        affected_stores = KeyFilter(
            self.read().join(deliveries, list(CELL_KEYS), "left_semi"), STORE_KEYS
        )
        if not affected_stores.keys.isEmpty():
            excluded_pairs = affected_stores.narrow(
                purchases.select(*CELL_KEYS).unionByName(deliveries.select(*CELL_KEYS))
            ).distinct()
            self.revise(
                model.for_stores(affected_stores), excluded_pairs, affected_stores
            )

    def revise(
        self,
        model: FactorModel,
        purchases: DataFrame,
        store_filter: KeyFilter | None = None,
        tag: str | None = None,
    ) -> None:
        """Re-rank offers and upsert them for stores whose offers changed.

        If ``model`` and ``purchases`` cover only a subset of stores, ``store_filter`` must identify that subset.
        """
        old_offers = self._table.read(store_filter)
        new_offers = top_products(model, purchases, self._n)
        joined = _collect_offers_by_store(old_offers, "_old").join(
            _collect_offers_by_store(new_offers, "_new"), list(STORE_KEYS), "full"
        )
        max_rank = greatest(array_size("_old"), array_size("_new"))
        changed = (
            joined.where(~col("_old").eqNullSafe(col("_new")))
            .withColumn("rank", explode(sequence(lit(1), max_rank)))
            .withColumn("_offer", try_element_at("_new", "rank"))
        )
        previous_rank = nullifzero(
            array_position(col("_old.product"), col("_offer.product"))
        ).cast("int")
        updates = changed.select(
            *_OFFER_KEYS,
            "_offer.product",
            "_offer.prediction",
            previous_rank.alias("previous_rank")
        )
        self._table.upsert(updates, tag, remove_where=col("product").isNull())


def _collect_offers_by_store(offers: DataFrame, output_col: str) -> DataFrame:
    offer = struct("rank", "product", "prediction")
    return offers.groupBy(*STORE_KEYS).agg(
        sort_array(collect_list(offer)).alias(output_col)
    )
