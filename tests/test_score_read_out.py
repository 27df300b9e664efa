"""Tests for the cost of training candidate models and materializing all their scores."""

from collections import Counter
from nextcase.limits import TILE_RATINGS
from nextcase.operators.training_matrix import TrainingMatrix
from tests.helpers import (
    make_cells_df,
    random_ratings,
    override_settings,
    collect_sorted,
)


def test_tiles_are_evenly_distributed_across_training_tasks(spark):
    cells = make_cells_df(spark, random_ratings(60, 14))
    with override_settings(spark, {TILE_RATINGS: cells.count() // 5}), TrainingMatrix(
        cells
    ) as matrix:
        tiles_per_task = Counter(
            task
            for task, _ in set(collect_sorted(matrix._tiles, "task", "store_block"))
        )
    assert list(tiles_per_task.values()) == [2] * 4
