"""Incremental model updates from the delivery feed between full hyperparameter searches.

A product's normal equations are a sum over the stores in its market, and the job persists that sum.
For each batch it solves for the stores that had a delivery, replaces their old contribution to the sum
with the new one, and solves for the products. Both steps are exact, as if all stores had been read
again, but training processes only the batch's stores.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, explode, lit, max_by

from nextcase.functions.columns import total
from nextcase.jobs.offer_table import OfferTable
from nextcase.operators.als import tag_single_fit, update_products
from nextcase.operators.deliveries import CELL_KEYS, STORE_KEYS
from nextcase.operators.joins import KeyFilter, lookup_join, repartition_by_row_count
from nextcase.operators.model import FactorModel
from nextcase.operators.offers import filter_purchases
from nextcase.operators.parameters import Fit, Params
from nextcase.operators.ratings import (
    MARKET,
    clamp_bounds,
    clamp_to_bounds,
    log_rating,
    replace_at_or_below,
)
from nextcase.operators.training_matrix import TrainingMatrix
from nextcase.session import cut_lineage, materialize_to_parquet
from nextcase.sources.tables import KeyedTable, Table
from nextcase.streaming.deliveries import deduplicate_valid_lines
from nextcase.streaming.feeds import FeedJob

_PRODUCT_KEY = ("market", "product")


class ModelUpdates(FeedJob):
    """Adds deliveries to ``cells``, updates the factor vectors and republishes the ``offers`` that change.

    A store missing from the model gets a vector as soon as it has sales. New products, markets without a model
    and the outlier bounds are not updated until the next full search. Call `begin` once before the first batch.

    Every batch changes the product vectors, and therefore all scores. All stores are re-ranked once every
    ``rerank_interval`` batches; other batches re-rank only stores with a delivery. Only changes are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        params: Params,
        n: int = 5,
        revise_all_every: int = 1,
    ):
        if revise_all_every < 1:
            raise ValueError(
                f"revise_all_every counts batches and must be at least 1, got {revise_all_every}"
            )
        super().__init__(spark, folder)
        self._revise_all_every = revise_all_every
        self.cells = KeyedTable(spark, f"{folder}/cells", CELL_KEYS)
        self.offers = OfferTable(spark, f"{folder}/offers", n)
        self._stores = KeyedTable(spark, f"{folder}/stores", STORE_KEYS)
        self._products = Table(spark, f"{folder}/products")
        self._bounds = Table(spark, f"{folder}/bounds")
        self._fits = [Fit(params)]

    def model(self) -> FactorModel:
        """Return a model with the current store and product vectors."""
        products = self._products.read(self._products.parts()[-1])
        return FactorModel(self._stores.read(), products.drop("terms"), MARKET)

    def begin(self, cells: DataFrame, model: FactorModel) -> None:
        """Initialize the tables from historical sales and the serving model. No-op if already initialized."""
        if self.offers.exists():
            return
        self.cells.replace(cells.select(*CELL_KEYS, "quantity"))
        self._bounds.write(
            clamp_bounds(replace_at_or_below(self.cells.read()), by=MARKET)
        )
        saved_stores = _cast_features_to_double(model.stores)
        products = _cast_features_to_double(model.products)
        with TrainingMatrix(self._rated(self.cells.read()), MARKET, products) as matrix:
            solved = matrix.solve_stores(
                tag_single_fit(products), self._fits
            ).withColumnRenamed("features", "_solved")
            stores = saved_stores.join(solved, list(STORE_KEYS), "full").withColumn(
                "features", coalesce("features", "_solved")
            )
            stores = cut_lineage(stores.drop("_solved"))
            self._stores.replace(stores.drop("fit"))
            terms = matrix.product_equations(
                stores.where(col("fit").isNotNull()), self._fits
            ).drop("fit")
            self._products.write(
                products.join(terms, list(_PRODUCT_KEY), "left"), "start"
            )
        self.offers.publish(
            self.model(), filter_purchases(self.cells.read(), "quantity")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_valid_lines(stream).select(*CELL_KEYS, "quantity")

    def apply(self, batch: DataFrame, tag: str) -> None:
        store_filter = KeyFilter(batch, STORE_KEYS)
        trained_tags = self._products.parts()
        rerank_all = [*trained_tags, tag].index(tag) % self._revise_all_every == 0
        versions = self.cells.versions(before=tag)
        cells = materialize_to_parquet(
            _apply_deliveries(
                (
                    versions
                    if rerank_all
                    else materialize_to_parquet(store_filter.narrow(versions))
                ),
                batch,
                store_filter,
            )
        )
        old_cells = cells.where("is_touched AND was_held").select(
            *CELL_KEYS, col("held").alias("quantity")
        )
        new_cells = cells.where("is_touched").select(*CELL_KEYS, "quantity")
        self.cells.upsert(
            cells.where("is_delivered").select(*CELL_KEYS, "quantity"), tag
        )
        # Products are written after stores, so a tag in the products table means that batch's training is complete.
        if tag not in trained_tags:
            self._learn(
                old_cells, new_cells, self._stores.read(store_filter, before=tag), tag
            )
        if rerank_all:
            self.offers.revise(
                self.model(), filter_purchases(cells, "quantity"), tag=tag
            )
        else:
            model = replace(self.model(), stores=self._stores.upserted(tag))
            self.offers.revise(
                model, filter_purchases(new_cells, "quantity"), store_filter, tag
            )

    def _learn(
        self,
        old_cells: DataFrame,
        new_cells: DataFrame,
        saved_stores: DataFrame,
        tag: str,
    ) -> None:
        """Update the vectors from one matrix of the affected stores' old and new cells, grouped by ``sign``."""
        state = self._products.read(self._products.parts()[-1])
        products = state.drop("terms").withColumn("sign", explode(lit([-1, 1])))
        ratings = self._rated(
            _with_sign(old_cells, -1).unionByName(_with_sign(new_cells, 1))
        )
        with TrainingMatrix(ratings, (*MARKET, "sign"), products) as matrix:
            solved = matrix.solve_stores(
                tag_single_fit(products.where(col("sign") == 1)), self._fits
            )
            self._stores.upsert(solved.select(*STORE_KEYS, "features"), tag)
            old_vectors = saved_stores.join(old_cells, list(STORE_KEYS), "left_semi")
            new_vectors = self._stores.upserted(tag)
            deltas = matrix.product_equations(
                tag_single_fit(
                    _with_sign(old_vectors, -1).unionByName(_with_sign(new_vectors, 1))
                ),
                self._fits,
            )
            signed_terms = _with_sign(state, 1).unionByName(
                deltas.drop("fit"), allowMissingColumns=True
            )
            self._products.write(
                update_products(
                    signed_terms, self._fits[0].params.regularization, MARKET
                ),
                tag,
            )

    def _rated(self, cells: DataFrame) -> DataFrame:
        return log_rating(
            clamp_to_bounds(
                lookup_join(replace_at_or_below(cells), self._bounds.read(), MARKET)
            )
        )


def _apply_deliveries(
    versions: DataFrame, deliveries: DataFrame, store_filter: KeyFilter
) -> DataFrame:
    """Return each cell's latest stored quantity (``held``) and its ``quantity`` after adding the deliveries."""
    delivery_totals = deliveries.groupBy(*CELL_KEYS).agg(
        total("quantity").alias("delivered")
    )
    affected_stores = store_filter.keys.withColumn("is_touched", lit(True))
    return (
        repartition_by_row_count(
            versions.unionByName(delivery_totals, allowMissingColumns=True), STORE_KEYS
        )
        .groupBy(*CELL_KEYS)
        .agg(
            max_by("quantity", "version").alias("held"),
            total("delivered").alias("delivered"),
            bool_or(col("version").isNotNull()).alias("was_held"),
            bool_or(col("version").isNull()).alias("is_delivered"),
        )
        .withColumn("quantity", coalesce("held", lit(0)) + col("delivered"))
        .drop("delivered")
        .join(affected_stores.hint("shuffle_hash"), list(STORE_KEYS), "left")
    )


def _with_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumn("sign", lit(sign))


def _cast_features_to_double(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("features", col("features").cast("array<double>"))
