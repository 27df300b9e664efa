import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from nextcase.llm import near_duplicates
from nextcase.llm.components import MAX_EDGES_IN_MEMORY, connected_components
from nextcase.llm.dart_minhash import WeightedSets, compute_signatures
from nextcase.llm.near_duplicates import (
    TEXTS_PER_BLOCK,
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from nextcase.llm.shingles import (
    are_similar,
    build_fingerprints,
    may_be_similar,
    build_weighted_shingles,
)
from tests.helpers import (
    assert_same_rows,
    make_df,
    override_settings,
    collect_sorted,
    watch,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_document_rows,
    random_words,
    random_text,
)


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    words = list(words)
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return words


def to_weighted_sets(*weights: np.ndarray) -> WeightedSets:
    set_indices, elements = np.nonzero(weights)
    return WeightedSets(
        len(weights),
        set_indices,
        elements.astype(np.uint64),
        np.array(weights)[set_indices, elements],
    )


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 1), (3, 500), (40, 0.01), (40, 5), (20_000, 1)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, scale):
    left, right = np.random.default_rng(elements).exponential(scale, (2, elements))
    right[1::4] = 0
    signatures = compute_signatures(to_weighted_sets(left, right), 4096)
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.03)
    assert np.array_equal(
        compute_signatures(to_weighted_sets(right), 4096)[0], signatures[1]
    )


def test_prefilter_has_no_false_negatives_and_rejects_dissimilar_pairs():
    base_words = random_words(0, 220)
    texts = [
        " ".join(apply_random_edits(base_words, seed % 6, seed)[seed % 23 :])
        for seed in range(70)
    ] + ["go on " * 90, "go on " * 80]
    fingerprints = build_fingerprints(build_weighted_shingles(pa.array(texts), 5))
    a, b = np.array(list(combinations(range(len(texts)), 2))).T
    shingle_counts = [brute_force.shingle_counts(text) for text in texts]
    shingles = fingerprints["shingles"].to_pylist()
    similarities = np.array(
        [
            float(brute_force.weighted_jaccard(shingle_counts[i], shingle_counts[j]))
            for i, j in zip(a, b)
        ]
    )
    is_candidate = may_be_similar(
        fingerprints["size"].to_numpy(), fingerprints["parity"], a, b, 0.8
    )
    assert len({len(parity) for parity in fingerprints["parity"].to_pylist()}) > 1
    assert (
        is_candidate[similarities >= 0.8].all()
        and similarities[is_candidate].min() > 0.72
    )
    assert [are_similar(shingles[i], shingles[j], 0.8) for i, j in zip(a, b)] == list(
        similarities >= 0.8
    )


def test_connected_components_handles_long_paths_and_hubs_across_partitions(
    spark, no_broadcast
):
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(200, node) for node in range(201, 300)]
        + [(310, 311)] * 2
    )
    with override_settings(
        spark,
        {
            MAX_EDGES_IN_MEMORY: 20,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        actual = dict(
            collect_sorted(
                connected_components(make_df(spark, "a long, b long", edges))
            )
        )
    expected = brute_force.components(312, edges)
    assert actual.keys() == {node for edge in edges for node in edge}
    assert (
        len({(actual[node], expected[node]) for node in actual})
        == len(set(actual.values()))
        == 3
    )


def test_clusters_match_brute_force_with_few_candidate_pairs(spark):
    edit_chain = [random_words(1, 120)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    variants = [
        apply_random_edits(random_words(2, 100), 1 + seed % 3, seed)
        for seed in range(150)
    ]
    # These have 80, 100 and 126 shingles: 80/100 is exactly at the similarity threshold, 100/126 is just below it.
    prefixes = [random_words(3, length) for length in (84, 104, 130)]
    texts = [" ".join(words) for words in [*edit_chain, *variants, *prefixes]]
    texts += [random_text(4, 30)] * 40 + [
        random_text(4, 30).upper().replace(" ", "\n "),
        "one two",
        "One  two",
        "two one",
    ]
    rows = (
        make_document_rows([*texts, *(random_text(seed, 50) for seed in range(10, 40))])
        + EDGE_CASE_DOCUMENTS
    )

    with override_settings(spark, {TEXTS_PER_BLOCK: 8}), watch(
        near_duplicates, "_verified"
    ) as verify_calls:
        result_df = cluster_near_duplicates(make_documents_df(spark, rows))
    cluster_labels = brute_force.near_duplicate_classes([text for _, text, _ in rows])
    cluster_sizes = Counter(cluster_labels)
    ids_by_cluster = {
        label: [
            row[0]
            for row, row_label in zip(rows, cluster_labels)
            if row_label == label and row[0] is not None
        ]
        for label in cluster_sizes
    }
    expected = [
        (row[0], min(ids_by_cluster[label], default=None), cluster_sizes[label])
        for row, label in zip(rows, cluster_labels)
    ]
    assert_same_rows(result_df.drop("kept"), expected)
    assert cluster_labels[163] == cluster_labels[164] != cluster_labels[165]
    assert sum(call[0].count() for call in verify_calls) < 3 * len(texts)


def test_deduplication_keeps_one_complete_row_per_cluster(spark, no_broadcast):
    duplicate_texts = [
        " ".join(apply_random_edits(random_words(5, 200), 1, seed)) for seed in range(4)
    ] * 6
    docs_df = make_documents_df(
        spark, make_document_rows(duplicate_texts) + EDGE_CASE_DOCUMENTS
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_edge_cases = {
        row for row in EDGE_CASE_DOCUMENTS if row[0] not in (9002, 9003)
    }
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "source"),
        [(0, duplicate_texts[0], "a"), *expected_edge_cases],
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
