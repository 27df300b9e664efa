"""Select hyperparameters by cross-validation, then refit the best candidate on all purchases."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, floor, greatest, lit, sqrt

from nextcase.functions.arrays import Columns
from nextcase.functions.least_squares import score_pairs
from nextcase.operators.als import fit_model, to_single_precision
from nextcase.operators.blending import blend_repeats
from nextcase.operators.evaluation import grid_totals
from nextcase.operators.holdout import assign_folds
from nextcase.operators.model import FactorModel
from nextcase.operators.parameters import (
    Fit,
    ParamGrid,
    Params,
    expand_grid,
    lookup_params,
)
from nextcase.operators.scoring import Tile, map_pairs, map_tiles
from nextcase.operators.training_matrix import TrainingMatrix
from nextcase.session import cut_lineage, materialize_to_parquet
from nextcase.sources.models import load_model, save_model
from nextcase.sources.tables import Table

_FIT_KEYS = ("param_id", "repeat_no")


@dataclass(frozen=True)
class CrossValidationResult:
    """``report`` holds each candidate's parameters and ``cv_rmse``; ``model`` is the refitted best model as saved.

    ``cells`` holds the ratings with their ``fold``; ``fold_fits`` holds the best candidate's models by held-out fold.
    """

    report: DataFrame
    best: Params
    best_error: float | None
    model: FactorModel
    cells: DataFrame
    fold_fits: FactorModel
    folds: int

    def scores(self) -> DataFrame:
        """Return ``rating``, ``fold``, ``cv_prediction`` and the final ``prediction`` for every store-product pair."""
        num_folds = self.folds
        refit_factors = self.model.rows().withColumn("repeat_no", lit(num_folds))
        ensemble = FactorModel.from_rows(
            self.fold_fits.rows().unionByName(refit_factors), ["repeat_no"]
        )

        def score_tile(tile: Tile) -> Columns:
            *fold_scores, refit_scores = (
                (stores @ products.T).ravel()
                for stores, products in _split_ensemble_factors(tile, num_folds + 1)
            )
            pairs = tile.pair_values("rating", "fold")
            fold = pairs["fold"].fill_null(num_folds).to_numpy()
            cv_scores = np.array([*fold_scores, np.mean(fold_scores, axis=0)])[
                fold, np.arange(len(fold))
            ]
            return {
                **pairs,
                "cv_prediction": cv_scores + 0.0,
                "prediction": refit_scores + 0.0,
            }

        output_types = {
            "rating": "double",
            "fold": "int",
            "cv_prediction": "double",
            "prediction": "double",
        }
        scored = map_pairs(
            blend_repeats(ensemble, "mean").stored(),
            score_tile,
            output_types,
            self.cells,
        )
        return scored.fillna(0.0, ["rating"])


def cross_validate(
    ratings: DataFrame,
    grid: ParamGrid,
    output_dir: str,
    num_folds: int = 3,
    seed: int = 0,
) -> CrossValidationResult:
    """Fit each candidate once per fold, refit the best on all ``ratings``, and save ``report`` and ``model``.

    Purchases use out-of-fold predictions; other pairs use the mean of the fold models. ``cv_rmse`` is the RMSE over
    all store-product pairs, computed without scoring every pair. Ties are broken by candidate order.
    """
    spark = ratings.sparkSession
    candidates = expand_grid(grid)
    fold_ratings = materialize_to_parquet(
        assign_folds(ratings.select("store", "product", "rating"), num_folds, seed)
    )
    fit_specs = [
        Fit(params, fold)
        for params, fold in itertools.product(candidates, range(num_folds))
    ]
    ratings_with_holdout = fold_ratings.withColumn(
        "held_out_in", array_compact(array("fold"))
    )
    with TrainingMatrix(ratings_with_holdout, concurrent_fits=len(fit_specs)) as matrix:
        products = matrix.fit_products(fit_specs, seed)
        factors = to_single_precision(
            FactorModel(
                matrix.solve_stores(products, fit_specs), products, ("fit",)
            ).rows()
        )
        factors = factors.withColumns(
            {
                "param_id": floor(col("fit") / num_folds),
                "repeat_no": col("fit") % num_folds,
            }
        )
        fold_models = FactorModel.from_rows(materialize_to_parquet(factors), _FIT_KEYS)

    def compute_tile_error(tile: Tile) -> Iterator[Columns]:
        yield {"squared_error": np.array([_squared_error(tile, num_folds)])}

    mse = F.sum("squared_error") / grid_totals(fold_ratings).first()["grid_size"]
    errors = cut_lineage(
        map_tiles(
            blend_repeats(fold_models, "mean").stored(),
            compute_tile_error,
            "squared_error double",
            fold_ratings,
        )
        .groupBy("param_id")
        .agg(sqrt(greatest(mse, lit(0.0))).alias("cv_rmse"))
    )
    best_id, best_error = errors.orderBy("cv_rmse", "param_id").first() or (0, None)
    cv_results = errors.withColumn(
        "_params", lookup_params(candidates, col("param_id"))
    )
    report = Table(spark, f"{output_dir}/report")
    models = Table(spark, f"{output_dir}/model")
    report.write(
        cv_results.select(
            "param_id",
            "_params.*",
            "cv_rmse",
            (col("param_id") == best_id).alias("is_best"),
        )
    )
    best_params = candidates[best_id]
    save_model(fit_model(fold_ratings, best_params, seed=seed), best_params, models)
    fold_fits = fold_models.only(param_id=best_id)
    return CrossValidationResult(
        report.read(),
        best_params,
        best_error,
        load_model(models),
        fold_ratings,
        fold_fits,
        num_folds,
    )


def _split_ensemble_factors(
    tile: Tile, num_models: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a mean ensemble of ``num_models`` equal-rank models into each model's store and product factors."""
    return zip(
        np.hsplit(tile.store_vectors, num_models),
        np.hsplit(tile.product_vectors * num_models, num_models),
    )


def _squared_error(tile: Tile, num_folds: int) -> float:
    """Sum the mean model's squared scores over all pairs, substituting the squared residual for each rated pair."""
    stores = tile.store_vectors
    products = tile.product_vectors
    rows, columns = tile.cell_positions
    in_tile = columns >= 0
    fold_scores = [
        score_pairs(*factors, rows[in_tile], columns[in_tile])
        for factors in _split_ensemble_factors(tile, num_folds)
    ]
    mean_scores = np.mean(fold_scores, axis=0)
    fold = tile.cell_field("fold").fill_null(num_folds).to_numpy()[in_tile]
    ratings = tile.cell_field("rating").fill_null(0).to_numpy()[in_tile]
    residuals = (
        np.array([*fold_scores, mean_scores])[fold, np.arange(len(fold))] - ratings
    )
    return (
        np.vdot(stores.T @ stores, products.T @ products)
        - mean_scores @ mean_scores
        + residuals @ residuals
    )
