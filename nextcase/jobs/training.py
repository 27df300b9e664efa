"""Train a model for every market in a single resumable run."""

import itertools
import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, desc, lag, lit, when

from nextcase.operators.als import tag_single_fit, fit_model
from nextcase.operators.fingerprints import (
    ratings_fingerprint,
    rows_fingerprint,
    same_ratings,
    short_digest,
)
from nextcase.operators.model import FactorModel
from nextcase.operators.parameters import Fit, Params
from nextcase.operators.ratings import MARKET
from nextcase.operators.training_matrix import TrainingMatrix
from nextcase.session import run_concurrently
from nextcase.sources.models import load_model, save_model
from nextcase.sources.tables import MarketTable, Table

log = logging.getLogger(__name__)


def train_markets(
    ratings: DataFrame,
    models: MarketTable,
    params: Params = Params(),
    seed: int = 0,
    markets_per_batch: int = 1,
    parallelism: int = 4,
) -> FactorModel:
    """Fit and save the markets missing from ``models``, largest first, then load and return all models.

    Each batch is saved as soon as it finishes. With thousands of small markets, increase ``markets_per_batch`` so
    they share Spark stages and a single write. Raises ValueError if a saved market has different ratings or settings.
    ``ratings`` is read several times, so materialize it first if it is expensive to compute.
    """
    summary = ratings.groupBy("market").agg(
        ratings_fingerprint("store", "product"), count("*").alias("cells")
    )
    fingerprints = {
        row[0]: row[1] for row in summary.orderBy(desc("cells"), "market").collect()
    }
    settings = {**asdict(params), "seed": seed}
    pending = dict(fingerprints)
    for metadata in models.notes().values():
        unchanged = all(
            [
                same_ratings(saved, pending.pop(market, saved))
                for market, saved in metadata["ratings"]
            ]
        )
        if not unchanged or metadata["settings"] != settings:
            raise ValueError("The table holds models of other ratings or settings")

    def train_batch(markets: Sequence[str]) -> None:
        model = fit_model(
            ratings.where(col("market").isin(list(markets))), params, MARKET, seed
        )
        metadata = {
            "settings": settings,
            "ratings": [(market, fingerprints[market]) for market in markets],
        }
        save_model(model, params, models, f"markets-{short_digest(*markets)}", metadata)

    batches = list(itertools.batched(pending, markets_per_batch))
    # Always write on the first run, so the table exists even if the ratings are empty.
    run_concurrently(
        ratings.sparkSession,
        train_batch,
        batches if batches or models.parts() else [()],
        parallelism,
    )
    return load_model(models, MARKET)


def train_until_converged(
    ratings: DataFrame,
    initial_factors: DataFrame,
    params: Params,
    output_dir: str,
    tolerance: float = 0.01,
) -> DataFrame:
    """Run ALS sweeps until the relative decrease in each market's loss is at most ``tolerance``.

    Starts from the product vectors in ``initial_factors`` and runs at most ``params.iterations`` sweeps. Each sweep
    is checkpointed to the ``sweeps`` table in ``output_dir``. A rerun resumes from there, or raises ValueError if the
    ratings, initial factors or settings differ. The final factors are saved to the `MarketTable` ``model``.
    Returns the ``loss`` and a ``converged`` flag for each market and ``sweep``.
    """
    spark = ratings.sparkSession
    fit_specs = [Fit(params)]
    checkpoints = Table(spark, f"{output_dir}/sweeps")
    initial_fingerprint = initial_factors.agg(
        rows_fingerprint("market", "product", "features")
    ).first()[0]
    metadata = {
        "ratings": ratings.agg(
            ratings_fingerprint("market", "store", "product")
        ).first()[0],
        "settings": [
            initial_fingerprint,
            params.alpha,
            params.regularization,
            tolerance,
        ],
    }
    saved = checkpoints.notes().get("sweep-0", metadata)
    if saved["settings"] != metadata["settings"] or not same_ratings(
        saved["ratings"], metadata["ratings"]
    ):
        raise ValueError(f"{output_dir} holds sweeps over other ratings or settings")

    def save_checkpoint(factors: DataFrame, sweep: int) -> None:
        features = col("features").cast("array<double>")
        checkpoint = factors.select(
            "market", lit(sweep).alias("sweep"), "product", features, "loss"
        )
        checkpoints.write(checkpoint, f"sweep-{sweep}", note=metadata)

    with TrainingMatrix(ratings, MARKET, initial_factors) as matrix:
        if not checkpoints.parts():
            save_checkpoint(
                initial_factors.withColumn("loss", lit(None).cast("double")), 0
            )
        for sweep in range(len(checkpoints.parts()), params.iterations + 1):
            recent_sweeps = checkpoints.read(*(f"sweep-{i}" for i in range(sweep)[-2:]))
            markets = _get_unconverged_markets(recent_sweeps, sweep - 1, tolerance)
            if not markets:
                break
            previous_factors = recent_sweeps.where(
                (col("sweep") == sweep - 1) & col("market").isin(markets)
            )
            save_checkpoint(
                matrix.sweep(tag_single_fit(previous_factors), fit_specs), sweep
            )
            log.info("%s: finished sweep %d", output_dir, sweep)

        history = checkpoints.read()
        last_sweeps = (
            history.groupBy("market")
            .agg(F.max("sweep").alias("sweep"))
            .where(col("sweep") > 0)
        )
        product_factors = history.join(last_sweeps, ["market", "sweep"]).select(
            "market", "product", "features"
        )
        penultimate_factors = history.join(
            last_sweeps.withColumn("sweep", col("sweep") - 1), ["market", "sweep"]
        )
        store_factors = matrix.solve_stores(
            tag_single_fit(penultimate_factors), fit_specs
        ).drop("fit")
        save_model(
            FactorModel(store_factors, product_factors, MARKET),
            params,
            MarketTable(spark, f"{output_dir}/model"),
        )
    previous_loss = lag("loss").over(Window.partitionBy("market").orderBy("sweep"))
    losses = (
        history.where(col("sweep") > 0)
        .groupBy("market", "sweep")
        .agg(F.sum("loss").alias("loss"))
    )
    return losses.withColumn(
        "converged", _has_converged(previous_loss, col("loss"), tolerance)
    )


def _get_unconverged_markets(
    history: DataFrame, sweep: int, tolerance: float
) -> list[str]:
    """Return the markets that ran ``sweep`` without converging, comparing its loss with the previous sweep's."""
    is_last = col("sweep") == sweep
    previous_loss, loss = (
        F.sum(when(condition, col("loss"))) for condition in (~is_last, is_last)
    )
    is_unconverged = bool_or(is_last) & ~_has_converged(previous_loss, loss, tolerance)
    return [
        row["market"]
        for row in history.groupBy("market")
        .agg(is_unconverged.alias("falling"))
        .where("falling")
        .collect()
    ]


def _has_converged(previous_loss: Column, loss: Column, tolerance: float) -> Column:
    return coalesce(previous_loss - loss <= tolerance * previous_loss, lit(False))
