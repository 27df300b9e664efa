"""Mix sources to target weights by hash-based sampling, with thresholds computed from histograms to avoid a sort.

Every document has a deterministic sampling hash, stored in the ``draw`` column. A source's target is met by a number
of full passes over it, plus one extra copy of the documents whose hash is below a threshold. All budgets use the same
hashes, so a smaller mix is a subset of every larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from nextcase.llm.staging import stage_to_storage
from nextcase.llm.text import sanitize_text, word_count, nest_input_row
from nextcase.operators.joins import equi_join, lookup_join
from nextcase.operators.ranking import number_rows

# The sampling hash has 60 bits, and each histogram level resolves 12 more of them.
_DRAW_BITS, _BUCKET_BITS = 60, 12

# Adds a non-negative ``weight`` column to a DataFrame of ``(source, source_size)``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, falling back to ``default_weight``."""
    _validate_weights([*weights.values(), default_weight])

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", coalesce(*cases, lit(float(default_weight)))
        )

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that cycles through ``weights``, with sources sorted by code point, nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_array = lit([float(weight) for weight in weights])
        numbered = number_rows(sources, [asc_nulls_last("source")], "place")
        return numbered.withColumn(
            "weight", weight_array[col("place") % len(weights)]
        ).drop("place")

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    ``thresholds`` has one row per source and budget, with ``source_size``, ``target``, ``passes`` and ``threshold``.
    ``sizes`` holds the ``doc_id``, ``source``, ``size`` and ``draw`` of each row used to build the plan.
    """

    thresholds: DataFrame
    sizes: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def report(self, budget: float) -> DataFrame:
        """Return ``(doc_id, source, size, source_size, target, copies)`` for each row, without rereading the text."""
        df = self._with_copies(self.sizes, budget)
        return df.select("doc_id", "source", "size", "source_size", "target", "copies")

    def apply(self, docs: DataFrame, budget: float) -> DataFrame:
        """Build the mix by emitting each row of ``docs`` once per planned copy, preserving all columns."""
        df = self._with_copies(
            nest_input_row(docs, source=col("source"), draw=_sampling_hash(self.seed)),
            budget,
        )
        return df.select(
            "row", explode(array_repeat(lit(0), col("copies").cast("int")))
        ).select("row.*")

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self.budgets}, not {budget}"
            )
        df = lookup_join(
            df,
            self.thresholds.where(col("budget") == budget),
            ["source"],
            nulls_match=True,
        )
        copies = col("passes") + (col("draw") < col("threshold")).cast("long")
        return df.withColumn("copies", coalesce(copies, lit(0)))


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budgets: Sequence[float] = (1.0,),
    max_passes: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Compute sampling thresholds for each of ``budgets``, given as multiples of the total word count of ``docs``.

    Each budget is allocated to sources by weight. Targets are capped at ``max_passes`` times the source size, and the
    excess is redistributed. Documents are never split, so a source misses its target by at most half a document. Only
    aggregates are shuffled, and only two numbers at a time are collected to the driver.

    A null source is treated as its own source, and null text counts as zero words. Rows with the same ``doc_id`` and
    text share a hash and are sampled together as one document. Sources with no words or zero weight are not sampled.
    """
    if max_passes < 1 or not budgets or min(budgets) < 0:
        raise ValueError(
            "A mix needs at least one pass and at least one budget, none of them negative"
        )
    budgets = tuple(sorted({float(budget) for budget in budgets}))
    doc_sizes = stage_to_storage(
        docs.select(
            "doc_id",
            "source",
            word_count(sanitize_text()).alias("size"),
            _sampling_hash(seed).alias("draw"),
        )
    )
    sources = stage_to_storage(
        weighting(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    targets = reduce(
        DataFrame.union,
        (_allocate_budget(sources, budget, max_passes) for budget in budgets),
    )
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.withColumns(
        {"passes": passes, "wanted": col("target") - passes * col("source_size")}
    )

    partial_pass_thresholds = _find_sampling_thresholds(
        doc_sizes.where("size > 0"),
        targets.where("wanted > 0").select("source", "budget", "wanted"),
    )
    thresholds = equi_join(
        targets, partial_pass_thresholds, ["source", "budget"], "left", nulls_match=True
    ).fillna(0, "threshold")
    return MixPlan(
        stage_to_storage(thresholds.drop("wanted")), doc_sizes, budgets, seed
    )


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError(f"Weights must be finite and not negative: {weights}")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", sanitize_text()), 64 - _DRAW_BITS
    )


def _allocate_budget(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Allocate a budget by water-filling: raise the words per unit weight until uncapped sources absorb the remainder."""
    capacity = max_passes * col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        remaining_words, uncapped_weight = sources.agg(
            budget * F.sum("source_size")
            - F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumns(
                {
                    "budget": lit(budget),
                    "target": least(capacity, weight * words_per_weight),
                }
            )
        words_per_weight = remaining_words / uncapped_weight


def _find_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source and budget in ``targets``, find the hash threshold that samples closest to ``wanted`` words.

    Each iteration splits the previous boundary buckets into a finer word count histogram, until each boundary bucket
    contains a single hash value.
    """
    targets = targets.withColumn("parent", lit(0).cast("long"))
    resolved = []
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        doc_sizes = doc_sizes.withColumn(
            "parent", shiftright("draw", shift + _BUCKET_BITS)
        )
        if resolved:
            parent_buckets = targets.select("source", "parent").distinct()
            doc_sizes = stage_to_storage(
                lookup_join(
                    doc_sizes,
                    parent_buckets,
                    ["source", "parent"],
                    "inner",
                    nulls_match=True,
                )
            )
        running_total = F.sum("words").over(
            Window.partitionBy("source", "parent").orderBy("bucket")
        )
        histogram = (
            doc_sizes.groupBy(
                "source", "parent", shiftright("draw", shift).alias("bucket")
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("first"),
                F.max("draw").alias("last"),
            )
            .withColumn("before", running_total - col("words"))
        )
        boundary_buckets = stage_to_storage(
            equi_join(
                histogram, targets, ["source", "parent"], "inner", nulls_match=True
            )
            .withColumn("wanted", col("wanted") - col("before"))
            .where("0 <= wanted AND wanted < words")
        )
        threshold = col("first") + (2 * col("wanted") >= col("words")).cast("long")
        resolved.append(
            boundary_buckets.where("first = last").select(
                "source", "budget", threshold.alias("threshold")
            )
        )
        targets = boundary_buckets.where("first < last").select(
            "source", "budget", "wanted", col("bucket").alias("parent")
        )
        if targets.isEmpty():
            break
    return reduce(DataFrame.union, resolved)
