"""Backtests that fit models and evaluate them on held-out or later purchases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count_if,
    lit,
    row_number,
    when,
)

from nextcase.operators.als import fit_model
from nextcase.operators.evaluation import percentile_ranks
from nextcase.operators.holdout import (
    Holdout,
    mask_held_out,
    filter_positive_cells,
    split,
)
from nextcase.operators.joins import KeyFilter
from nextcase.operators.model import FactorModel
from nextcase.operators.offers import top_products
from nextcase.operators.parameters import Params
from nextcase.operators.ratings import binary_rating, log_rating, store_share_rating
from nextcase.session import materialize_to_parquet


def predict_held_out(
    ratings: DataFrame, params: Params = Params(), holdout: Holdout = Holdout()
) -> DataFrame:
    """Fit on the training split and return positive ratings with ``held_out``, ``prediction`` and ``percentile``."""
    cells = materialize_to_parquet(
        split(ratings.select("store", "product", "rating"), holdout)
    )
    positives = filter_positive_cells(cells, holdout.threshold).select(
        "store", "product", "rating", "held_out"
    )
    ranks = percentile_ranks(
        _fit_training_set(cells, params, holdout),
        positives.withColumn("wanted", lit(True)),
    )
    return positives.join(ranks, ["store", "product"])


def compare_rating_schemes(
    cells: DataFrame, params: Params, holdout: Holdout = Holdout()
) -> DataFrame:
    """Compare the ranking quality of binary, log and store-share ratings on the same holdout of raw ``cells``.

    The three models are fitted together. ``is_best`` flags the scheme with the lowest ``mean_percentile``.
    """
    split_cells = materialize_to_parquet(split(cells, holdout))
    is_purchase = col("quantity") > holdout.threshold

    def label_scheme(
        name: str, rated: DataFrame, condition: Column = is_purchase
    ) -> DataFrame:
        rating = when(condition, col("rating")).otherwise(0.0).alias("rating")
        return rated.select(
            lit(name).alias("scheme"),
            "store",
            "product",
            "quantity",
            "held_out",
            rating,
        )

    schemes = (
        label_scheme("binary", binary_rating(split_cells))
        .unionByName(label_scheme("log", log_rating(split_cells)))
        .unionByName(
            label_scheme(
                "share",
                store_share_rating(split_cells),
                is_purchase & (col("store_total") > 0),
            )
        )
    )
    model = _fit_training_set(mask_held_out(schemes), params, holdout, by=["scheme"])
    ranks = percentile_ranks(
        model, schemes.where("held_out").withColumn("wanted", lit(True))
    )
    stats = schemes.groupBy("scheme").agg(
        count_if("held_out").alias("held_out"),
        avg(when(is_purchase, col("rating"))).alias("mean_rating"),
    )
    report = stats.join(
        ranks.groupBy("scheme").agg(avg("percentile").alias("mean_percentile")),
        "scheme",
        "left",
    )
    rank = row_number().over(
        Window.orderBy(asc_nulls_last("mean_percentile"), "scheme")
    )
    return report.withColumn("is_best", rank == 1)


def backtest_offers(
    past_ratings: DataFrame,
    later_cells: DataFrame,
    params: Params = Params(),
    n: int = 10,
) -> DataFrame:
    """Fit on ``past_ratings`` and return each active store's top ``n`` offers, flagging those later ``adopted``."""
    purchases = filter_positive_cells(past_ratings)
    model = fit_model(past_ratings, params).for_stores(KeyFilter(purchases, ["store"]))
    adopted = later_cells.where(col("quantity") > 0).select(
        "store", "product", lit(True).alias("adopted")
    )
    offers = top_products(model, purchases, n, decimals=None)
    return (
        offers.join(adopted, ["store", "product"], "left")
        .fillna(False)
        .select(*offers.columns, "adopted")
    )


def _fit_training_set(
    cells: DataFrame, params: Params, holdout: Holdout, by: Sequence[str] = ()
) -> FactorModel:
    training = cells.select(
        *by, "store", "product", col("train_rating").alias("rating")
    )
    return fit_model(training, params, by, holdout.seed)
