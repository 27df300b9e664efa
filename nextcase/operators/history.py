"""Track the history of transforms applied to a ratings table.

The history is stored in the metadata of the ``quantity`` and ``rating`` columns, so it is preserved
across filters, joins and Parquet round trips.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, element_at, inline, lit, struct

from nextcase.functions.columns import total
from nextcase.session import cut_lineage

_TARGET_COLUMNS = ("quantity", "rating")


class TransformStep(NamedTuple):
    """A recorded transform with its target column, source column and description."""

    step_no: int
    target: str
    source_column: str
    note: str


def get_transform_history(ratings: DataFrame) -> list[TransformStep]:
    """Return the transforms applied so far, oldest first."""
    steps = []
    for field in ratings.schema:
        if field.name in _TARGET_COLUMNS:
            source = field.metadata.get("source_column", field.name)
            entries = field.metadata.get("steps", [])
            steps += [
                TransformStep(entry["step_no"], field.name, source, entry["note"])
                for entry in entries
            ]
    return sorted(steps)


def source_column(ratings: DataFrame) -> str:
    """Return the name of the source column that ``quantity`` was read from."""
    return ratings.schema["quantity"].metadata.get("source_column", "quantity")


def init_rating_columns(raw_quantity: Column, source: str) -> list[Column]:
    """Return ``raw_quantity`` and copies of it named ``quantity`` and ``rating``, with an empty history."""
    targets = [
        raw_quantity.alias(name, metadata={"source_column": source})
        for name in _TARGET_COLUMNS
    ]
    return [raw_quantity.alias("raw_quantity"), *targets]


def apply_step(ratings: DataFrame, target: str, value: Column, note: str) -> DataFrame:
    """Set ``target`` to ``value`` and record the step. ``rating`` mirrors ``quantity`` until explicitly set."""
    history = get_transform_history(ratings)
    metadata = {field.name: field.metadata for field in ratings.schema}
    existing = metadata.get(target, {})
    metadata[target] = {
        **existing,
        "steps": [
            *existing.get("steps", []),
            {"step_no": len(history) + 1, "note": note},
        ],
    }
    has_rating_step = any(step.target == "rating" for step in history)
    update_cols = [target] if has_rating_step else [target, "rating"]
    return ratings.withColumns(
        {
            name: value.alias(name, metadata=metadata.get(name, {}))
            for name in update_cols
        }
    )


def trace_steps(
    ratings: DataFrame, transforms: Sequence[Callable[[DataFrame], DataFrame]]
) -> tuple[DataFrame, DataFrame]:
    """Apply ``transforms`` and return the result with a report of ``changed_rows`` and ``total`` per ``step_no``.

    Each step writes its output to a separate temporary column, so all metrics are aggregated in one pass.
    """
    step_metrics, trace_cols = [], []
    for transform in transforms:
        ratings = transform(ratings.withColumn("_before", struct(*_TARGET_COLUMNS)))
        step = get_transform_history(ratings)[-1]
        value = col(step.target)
        trace_col = f"_trace_{step.step_no}"
        changed = ~value.eqNullSafe(col("_before")[step.target])
        ratings = ratings.withColumn(
            trace_col, struct(changed.alias("changed"), value.alias("value"))
        )
        aggs = count_if(f"{trace_col}.changed").alias("changed_rows"), total(
            f"{trace_col}.value"
        ).alias("total")
        step_metrics.append(struct(lit(step.step_no).alias("step_no"), *aggs))
        trace_cols.append(trace_col)
    traced = cut_lineage(ratings.drop("_before"))
    return traced.drop(*trace_cols), traced.agg(
        array(*step_metrics).alias("_effects")
    ).select(inline("_effects"))


def with_step_metadata(df: DataFrame, steps: Sequence[TransformStep]) -> DataFrame:
    """Add ``target``, ``source_column`` and ``note`` for each ``step_no``. ``steps`` must be the full history."""
    field_arrays = {
        name: lit([getattr(step, name) for step in steps])
        for name in TransformStep._fields[1:]
    }
    return df.withColumns(
        {
            name: element_at(values, col("step_no"))
            for name, values in field_arrays.items()
        }
    )
