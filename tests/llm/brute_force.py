"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, length):
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def shingle_counts(text, length=5):
    words = split_words((text or "").lower())
    return Counter(windows(words, length) or [tuple(words)])


def weighted_jaccard(left: Counter, right: Counter) -> Fraction:
    return Fraction((left & right).total(), (left | right).total())


def components(num_nodes, edges):
    """Label each node with the smallest node in its connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def near_duplicate_classes(texts, threshold=Fraction(4, 5)):
    """Label each text with the index of the first text in its near-duplicate cluster."""
    shingle_bags = [shingle_counts(text) for text in texts]
    inverted_index = defaultdict(list)
    for text_index, bag in enumerate(shingle_bags):
        for shingle in bag:
            inverted_index[shingle].append(text_index)
    overlapping = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    sizes = [bag.total() for bag in shingle_bags]
    candidates = (
        (a, b)
        for a, b in overlapping
        if min(sizes[a], sizes[b]) >= threshold * max(sizes[a], sizes[b])
    )
    return components(
        len(texts),
        [
            (a, b)
            for a, b in candidates
            if weighted_jaccard(shingle_bags[a], shingle_bags[b]) >= threshold
        ],
    )


def count_greedy_tokens(
    word: bytes, initial_tokens: set, continuation_tokens: set
) -> int:
    count = 0
    while word:
        vocab = continuation_tokens if count else initial_tokens
        length = next(
            (
                length
                for length in range(min(len(word), 128), 0, -1)
                if word[:length] in vocab
            ),
            0,
        )
        if not length:
            return 0
        word, count = word[length:], count + 1
    return count


def repeated_ngram_positions(word_lists, n):
    """Return each list's word positions covered by an n-gram that occurs more than once across all lists."""
    counts = Counter(ngram for words in word_lists for ngram in windows(words, n))
    return [
        {
            start + offset
            for start, ngram in enumerate(windows(words, n))
            if counts[ngram] > 1
            for offset in range(n)
        }
        for words in word_lists
    ]


def text_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    repeated_word_count = len(repeated_ngram_positions([words], 3)[0])
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
    )


def find_base_secrets(text):
    """Return ``kind:start:end`` spans for the base secret kinds, using regex scans of the full text."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for _, _, span in matches]


def mix_targets(sizes, weights, budget, max_passes):
    targets, remaining = {}, budget * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, unallocated))
            for source in unallocated
        }
        capped = {
            source: cap
            for source in shares
            if shares[source] > (cap := max_passes * sizes[source])
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


def nearest_neighbors(ids, vectors, query_ids, k):
    """Map each query ID to its ``k`` nearest neighbors as (vec_id, distance) pairs, excluding itself."""
    ids, vectors = np.asarray(ids), np.asarray(vectors, np.float32).astype(np.float64)
    result = {}
    for query_id in query_ids:
        distances = np.sqrt(((vectors - vectors[ids == query_id][0]) ** 2).sum(axis=1))
        nearest_rows = [
            row for row in np.lexsort((ids, distances)) if ids[row] != query_id
        ][:k]
        result[query_id] = [
            (int(ids[row]), float(distances[row])) for row in nearest_rows
        ]
    return result
