"""Factor models: one latent vector per store and per product, whose dot product is the pair's score."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, size

from nextcase.functions.columns import is_zero_vector, zero_vector
from nextcase.operators.joins import KeyFilter, with_group_values
from nextcase.operators.matrix import AXES, codes_by_axis, unpivot_axes
from nextcase.session import cut_lineage


@dataclass(frozen=True)
class FactorModel:
    """Store and product factors, with an independent model for each value of the ``by`` columns.

    ``stores`` has the ``by`` columns, ``store`` and ``features``; ``products`` is analogous. Within
    one model, codes are unique and all vectors have the same length.
    """

    stores: DataFrame
    products: DataFrame
    by: tuple[str, ...] = ()

    @classmethod
    def from_rows(cls, df: DataFrame, by: Sequence[str] = ()) -> Self:
        """Build a model from a DataFrame in the format returned by `rows`."""
        axis_dfs = (
            df.where(col("axis") == axis).select(*by, axis, "features") for axis in AXES
        )
        return cls(*axis_dfs, tuple(by))

    def rows(self) -> DataFrame:
        """Union the store and product vectors; ``axis`` indicates whether ``store`` or ``product`` is set."""
        stores = self.stores.withColumn("axis", lit("store"))
        products = self.products.withColumn("axis", lit("product"))
        return stores.unionByName(products, allowMissingColumns=True)

    def where(self, condition: Column) -> Self:
        """Filter to the models whose ``by`` columns satisfy ``condition``."""
        return replace(
            self,
            stores=self.stores.where(condition),
            products=self.products.where(condition),
        )

    def only(self, **filters: object) -> Self:
        """Filter on values of the ``by`` columns and drop those columns, e.g. ``only(market="IL")``."""
        model = self
        for name, value in filters.items():
            model = model.where(col(name) == value)
        by = tuple(name for name in self.by if name not in filters)
        return replace(
            model,
            stores=model.stores.drop(*filters),
            products=model.products.drop(*filters),
            by=by,
        )

    def for_stores(self, store_filter: KeyFilter) -> Self:
        """Restrict the model to the stores selected by ``store_filter``."""
        return replace(self, stores=store_filter.narrow(self.stores))

    def padded_to(self, cells: DataFrame) -> Self:
        """Return a model with exactly the stores and products in ``cells``; missing ones get zero vectors."""
        vector_sizes = self.products.groupBy(*self.by).agg(
            F.max(size("features")).alias("_width")
        )
        features = coalesce("features", zero_vector(coalesce("_width", lit(1)))).alias(
            "features"
        )

        def pad_axis(vectors: DataFrame, axis: str) -> DataFrame:
            keys = [*self.by, axis]
            codes = with_group_values(
                cells.select(*keys).distinct(), vector_sizes, self.by
            )
            return codes.join(vectors, keys, "left").select(*keys, features)

        return replace(
            self,
            stores=pad_axis(self.stores, "store"),
            products=pad_axis(self.products, "product"),
        )

    def stored(self) -> Self:
        """Materialize the model. Use this when the vectors are expensive to compute and read more than once."""
        return replace(
            self, stores=cut_lineage(self.stores), products=cut_lineage(self.products)
        )

    def shared_keys(self, df: DataFrame) -> list[str]:
        """Return the ``by`` columns present in ``df``. Models that differ only in the others share its rows."""
        return [name for name in self.by if name in df.columns]


def compute_coverage(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Per model and axis, count the codes that are covered, have a zero vector, are missing or are outdated."""
    current_codes = codes_by_axis(ratings, model.by).withColumn("_current", lit(True))
    model_codes = model.rows().select(
        *model.by,
        "axis",
        _coalesce_axis_code().alias("code"),
        is_zero_vector("features").alias("_zero")
    )
    is_current = col("_current").isNotNull()
    is_zero = col("_zero")
    return (
        current_codes.join(model_codes, [*model.by, "axis", "code"], "full")
        .groupBy(*model.by, "axis")
        .agg(
            count_if(is_current & ~is_zero).alias("covered"),
            count_if(is_current & is_zero).alias("zero_vector"),
            count_if(is_zero.isNull()).alias("missing"),
            count_if(~is_current).alias("outdated"),
        )
    )


def vectors_with_support(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return every vector by ``axis`` and ``code``, with its count of positive ratings as ``positives``."""
    keys = [*model.by, "axis", "code"]
    positive_counts = (
        unpivot_axes(ratings.where(col("rating") > 0), model.by).groupBy(*keys).count()
    )
    vectors = (
        model.rows()
        .withColumn("code", _coalesce_axis_code())
        .join(positive_counts, keys, "left")
    )
    return vectors.select(
        *keys, coalesce("count", lit(0)).alias("positives"), "features"
    )


def _coalesce_axis_code() -> Column:
    return coalesce(*(col(axis).cast("string") for axis in AXES))
