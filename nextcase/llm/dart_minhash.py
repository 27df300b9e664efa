"""DartMinHash (Christiani, 2020): signatures whose coordinates match with probability equal to weighted Jaccard similarity.

Each element has a weight-by-rank quadrant containing random points ("darts"), on average one per unit area. Dart
positions are derived from hashes, so they are the same for all sets. A dart hits a set if it lies within the element's
weight. Each dart is assigned to one signature coordinate, which stores the minimum rank of its hits. Darts are only
generated up to a rank limit that is likely to fill every coordinate, so a signature costs about
``length * log(length) + elements`` rather than their product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from nextcase.llm.batches import GOLDEN_GAMMA, concat_ranges, mix_hash64

# CDF of the Poisson distribution with mean 1, scaled to 32 bits.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]) * 2**32
).astype(np.uint64)


@dataclass(frozen=True)
class WeightedSets:
    """``count`` non-empty sets, stored as one entry per (set, element) pair. Weights must be positive."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


def compute_signatures(sets: WeightedSets, length: int, seed: int = 0) -> np.ndarray:
    """Return a signature of ``length`` ranks for each set. Each row is independent of the other sets."""
    min_ranks = np.full((sets.count, length), np.inf)
    rank_limits = (
        length
        * (math.log(length) + 2)
        / np.bincount(sets.owners, sets.weights, sets.count)
    )
    set_ids, weights = sets.owners, sets.weights
    elements = mix_hash64(sets.elements ^ mix_hash64(np.array([seed], np.uint64)))
    while len(set_ids):
        for entries, coordinate_hashes, ranks in _generate_darts(
            elements, weights, rank_limits[set_ids]
        ):
            np.minimum.at(
                min_ranks.reshape(-1),
                set_ids[entries] * length + (coordinate_hashes * length >> 16),
                ranks,
            )
        unfilled = np.isinf(min_ranks).any(axis=1)[set_ids]
        set_ids = set_ids[unfilled]
        elements = elements[unfilled]
        weights = weights[unfilled]
        rank_limits = rank_limits * 2
    return min_ranks


def hash_bands(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Split each signature into ``bands`` equal LSH bands and return a signed 64-bit hash per band."""
    banded = signatures.view(np.uint64).reshape(len(signatures), bands, -1)
    hashes = np.tile(
        mix_hash64(np.arange(bands, dtype=np.uint64)), (len(signatures), 1)
    )
    for coordinate in range(banded.shape[2]):
        hashes = mix_hash64(hashes ^ banded[:, :, coordinate])
    return hashes.view(np.int64)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield entry indices, 16-bit coordinate hashes and ranks for the darts within each entry's weight and rank limit.

    Both axes are split into regions that double in size, and each region into cells of area 1. Cells span less rank at
    large weights and less weight at large ranks, so few darts are generated only to be rejected.
    """
    for weight_step, weight_entries in _doubling_regions(
        weights, np.arange(len(weights))
    ):
        for rank_step, entries in _doubling_regions(rank_limits, weight_entries):
            left = 2.0**weight_step - 1
            bottom = 2.0**rank_step - 1
            width = 2.0 ** (weight_step - rank_step)
            height = 2.0 ** (rank_step - weight_step)
            num_columns = np.minimum(
                np.ceil((weights[entries] - left) / width), 2**rank_step
            ).astype(np.int64)
            num_rows = np.minimum(
                np.ceil((rank_limits[entries] - bottom) / height), 2**weight_step
            ).astype(np.int64)
            num_cells = num_columns * num_rows
            cell_entries = np.repeat(entries, num_cells)
            column, row = np.divmod(
                concat_ranges(0, num_cells), np.repeat(num_rows, num_cells)
            )
            cell_keys = (
                (column << weight_step | row) << 12 | weight_step << 6 | rank_step
            ).view(np.uint64)
            cell_hashes = mix_hash64(elements[cell_entries] + cell_keys * GOLDEN_GAMMA)

            uniform_samples = cell_hashes >> np.uint64(32)
            cells = np.arange(len(cell_entries))
            for dart_index, cdf_threshold in enumerate(_POISSON_CDF):
                cells = cells[uniform_samples[cells] >= cdf_threshold]
                if not len(cells):
                    break
                dart_hashes = mix_hash64(
                    cell_hashes[cells] + np.uint64(dart_index)
                ).view(np.int64)
                dart_entries = cell_entries[cells]
                ranks = (
                    bottom + (row[cells] + (dart_hashes & 0xFFFFFFFF) / 2**32) * height
                )
                dart_weights = (
                    left
                    + (column[cells] + (dart_hashes >> 32 & 0xFFFF) / 2**16) * width
                )
                hits = np.flatnonzero(
                    (ranks < rank_limits[dart_entries])
                    & (dart_weights < weights[dart_entries])
                )
                yield dart_entries[hits], dart_hashes[hits] >> 48 & 0xFFFF, ranks[hits]


def _doubling_regions(
    extents: np.ndarray, entries: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each step with the ``entries`` that extend into the region starting at ``2**step - 1``."""
    step = 0
    while len(entries := entries[extents[entries] > 2.0**step - 1]):
        yield step, entries
        step += 1
