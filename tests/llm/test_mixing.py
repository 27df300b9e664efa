from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from nextcase.llm.mixing import round_robin_weights, named_weights, plan_mix
from tests.helpers import collect_sorted
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents_df

# The "hot" source is large enough that boundary buckets contain multiple documents and need refinement.
ROWS = [
    (n, "w " * (1 + n % 9), "hot" if n % 4 else f"s{n % 7}") for n in range(24_000)
] + EDGE_CASE_DOCUMENTS
BUDGETS = [0.2, 0.7, 1.5, 3]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(
        make_documents_df(spark, [*ROWS, (1, None, "wordless")]),
        round_robin_weights([3, 1, 2]),
        BUDGETS,
        max_passes=2,
    )


@pytest.mark.parametrize("budget", BUDGETS)
def test_per_source_target_error_matches_sort_based_sampling(mix, budget):
    sizes_by_draw = defaultdict(Counter)
    for source, draw, size in collect_sorted(mix.sizes, "source", "draw", "size"):
        sizes_by_draw[source][draw] += size
    source_sizes = Counter({"wordless": 0})
    for _, text, source in ROWS:
        source_sizes[source] += len(brute_force.split_words(text))
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
        )
    )
    targets = brute_force.mix_targets(source_sizes, weights, budget, max_passes=2)

    sampled_sizes = Counter()
    for _, source, size, source_size, target, copies in mix.report(budget).collect():
        assert (
            0 <= copies <= 2
            and source_size == source_sizes[source]
            and abs(target - targets[source]) < 1e-6
        )
        sampled_sizes[source] += size * copies
    for source, target in targets.items():
        cumulative_sizes = accumulate(
            list(sizes_by_draw[source].values()) * 2, initial=0
        )
        assert abs(sampled_sizes[source] - target) == pytest.approx(
            min(abs(word_count - target) for word_count in cumulative_sizes)
        )


def test_smaller_budget_mix_is_subset_of_larger_mix(mix):
    copy_counts = [
        dict(
            collect_sorted(
                mix.report(budget).where("source = 'hot'"), "doc_id", "copies"
            )
        )
        for budget in BUDGETS
    ]
    for smaller, larger in zip(copy_counts, copy_counts[1:]):
        assert smaller != larger and all(
            smaller[doc_id] <= larger[doc_id] for doc_id in smaller
        )


def test_mixed_rows_match_report_regardless_of_partitioning(spark, mix):
    docs_df = make_documents_df(spark, ROWS[::-1]).repartition(5)
    mixed_df = mix.apply(docs_df, 1.5)
    expected = Counter()
    for doc_id, source, copies in collect_sorted(
        mix.report(1.5), "doc_id", "source", "copies"
    ):
        expected[doc_id, source] += copies
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_sorted(mixed_df, "doc_id", "source")) == expected
    with pytest.raises(ValueError, match="planned"):
        mix.apply(docs_df, 1)


def test_excludes_sources_without_a_weight(spark):
    docs_df = make_documents_df(
        spark,
        [(n, "one two", source) for n in range(10) for source in ("a", "b", None)],
    )
    mixed_df = plan_mix(docs_df, named_weights({"a": 2, None: 1}), [0.3]).apply(
        docs_df, 0.3
    )
    assert Counter(collect_sorted(mixed_df, "source")) == {("a",): 6, (None,): 3}
