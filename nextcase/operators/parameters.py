"""Model hyperparameters and parameter grids for grid search."""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, struct

ParamGrid = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class Params:
    """ALS hyperparameters. ``alpha`` scales ratings into weights; ``iterations`` is the ALS iterations per fit."""

    alpha: float = 1.0
    factors: int = 10
    regularization: float = 0.01
    iterations: int = 10

    def __post_init__(self):
        for field in fields(self):
            value = getattr(self, field.name)
            if not value > 0 or field.type(value) != value:
                raise ValueError(
                    f"{field.name} must be a positive {field.type.__name__}, got {value!r}"
                )
            object.__setattr__(self, field.name, field.type(value))

    def as_struct(self) -> Column:
        return struct(*(lit(value).alias(name) for name, value in asdict(self).items()))


@dataclass(frozen=True)
class Fit:
    """One model to train. Cells held out in repeat ``repeat_no`` are excluded from training."""

    params: Params = Params()
    repeat_no: int | None = None


def expand_grid(grid: ParamGrid) -> list[Params]:
    """Return every combination of the grid's values, with the last parameter varying fastest.

    A candidate's index is its ``param_id``. Parameters that the grid omits keep their defaults.
    """
    valid_names = [field.name for field in fields(Params)]
    if not set(grid) <= set(valid_names):
        raise ValueError(f"A grid may set {valid_names}, got {list(grid)}")
    if not all(grid.values()):
        raise ValueError("Every parameter of a grid needs at least one value")
    settings = [[(name, value) for value in values] for name, values in grid.items()]
    return [Params(**dict(combination)) for combination in itertools.product(*settings)]


def lookup_params(candidates: Sequence[Params], param_id: Column) -> Column:
    """Return the candidate at index ``param_id`` as a struct column."""
    return array(*(candidate.as_struct() for candidate in candidates))[param_id]
