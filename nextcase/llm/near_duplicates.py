"""Near-duplicate document clustering using locality-sensitive hashing (LSH) on DartMinHash signatures.

Two texts are connected by an *edge* if they share a signature band and their shingle multisets meet the similarity
threshold. Clusters are the connected components of that graph. A bucket may hold a third of the corpus, so its pairs
are never materialised. Instead:

1. Identical texts are deduplicated into a single node.
2. Each node verifies two randomly sampled candidate neighbours. This takes linear time and leaves roughly as many
   edges between different components as there are nodes (Holm, King, Thorup, Zamir and Zwick, 2019).
3. Buckets that still span several components are split into tiles of bounded size, where every cross-component pair
   is checked by a prefilter. This ensures that no edge that could merge two clusters is missed.

A large bucket of texts that are similar but below the threshold still costs one prefilter check per pair, although
rejected pairs produce no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    isnull,
    least,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from nextcase.functions.arrays import to_vectors
from nextcase.limits import Limit
from nextcase.llm.batches import (
    slice_by_weight,
    concat_ranges,
    find_runs,
    mix_hash64,
    rebatch_by_text_bytes,
    rebatch_by_group,
)
from nextcase.llm.components import connected_components, relabel_components
from nextcase.llm.dart_minhash import WeightedSets, hash_bands, compute_signatures
from nextcase.llm.shingles import (
    are_similar,
    build_fingerprints,
    may_be_similar,
    build_weighted_shingles,
)
from nextcase.llm.staging import stage_to_storage
from nextcase.llm.text import sanitize_text, nest_input_row
from nextcase.operators.joins import lookup_join, salted_join
from nextcase.session import use_small_batches

# Number of texts per block within a bucket; a tile is a pair of blocks. Affects speed and memory use, not results.
TEXTS_PER_BLOCK = Limit("spark.nextcase.llm.blockTexts", 256)

# A text's weight in a block increases by one per this many shingles, which bounds the block's size in bytes.
_LONG_TEXT_THRESHOLD = 16_384

# Number of subsequent texts in the same block that a node is compared with when sampling neighbours.
_INITIAL_WINDOW_SIZE = 8

_TILE_KEYS = ("bucket", "low", "high")
_CANDIDATE_SCHEMA = (
    "node long, bands array<int>, size long, parity binary, shingles binary"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and signature parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is 2e-4 at a similarity of 0.8, and 2e-6 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 28
    band_length: int = 6
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_length) < 1
        ):
            raise ValueError(
                f"The threshold must be in (0, 1] and all lengths positive: {self}"
            )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, kept)`` for each row of ``docs``.

    ``docs`` is scanned three times, so it should be a stored table.

    Similarity is weighted Jaccard over the counts of lower-case word shingles. ``class_id`` is the smallest
    ``doc_id`` in the cluster, or null if there is none, and ``kept`` flags that document. If two texts share that id,
    the one with the smaller digest is kept. ``class_size`` is the cluster's row count. A text shorter than a shingle
    only matches texts with the same words, so null, empty and blank texts form one cluster. Duplicate rows get
    identical results. Other columns are ignored.
    """
    rows = docs.select("doc_id", _digest().alias("digest"))
    return lookup_join(
        rows, _find_duplicate_clusters(docs, similarity), ["digest"]
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (col("class_size").isNull() | _is_cluster_representative()).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by `cluster_near_duplicates`."""
    rows = nest_input_row(docs, doc_id=col("doc_id"), digest=_digest())
    rows = lookup_join(rows, _find_duplicate_clusters(docs, similarity), ["digest"])
    min_hash_row = min_by("row", xxhash64(to_json("row")))
    representatives = (
        rows.where(_is_cluster_representative())
        .groupBy("digest")
        .agg(min_hash_row.alias("row"))
    )
    return (
        rows.where(col("class_size").isNull())
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _digest() -> Column:
    return unhex(md5(sanitize_text()))


def _is_cluster_representative() -> Column:
    return col("leading_text") & col("doc_id").eqNullSafe(col("class_id"))


def _find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(digest, class_id, class_size, leading_text)`` for texts in clusters with more than one row."""
    use_small_batches(docs.sparkSession)
    rows = docs.select(
        col("doc_id").cast("long"),
        _digest().alias("digest"),
        sanitize_text().alias("text"),
    )
    unique_texts = stage_to_storage(
        rows.mapInArrow(
            partial(_add_lsh_buckets, similarity),
            "doc_id long, digest binary, buckets array<long>",
        )
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    node_buckets = unique_texts.select("node", explode("buckets").alias("bucket"))
    shared_buckets = stage_to_storage(
        node_buckets.groupBy("bucket").agg(count("*").alias("crowd")).where("crowd > 1")
    )
    members = stage_to_storage(
        salted_join(node_buckets, shared_buckets, ["bucket"], counted="crowd")
    )

    candidate_keys = stage_to_storage(
        unique_texts.join(members.select("node").distinct(), "node").select(
            "digest", "node"
        )
    )
    candidates = stage_to_storage(
        lookup_join(rows, candidate_keys, ["digest"], "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
        .mapInArrow(partial(_compute_fingerprints, similarity), _CANDIDATE_SCHEMA)
    )

    components = candidates.select("node", col("node").alias("component"))
    for generate_pairs in (_sample_candidate_pairs, _find_remaining_pairs):
        fingerprints = candidates.drop("shingles").join(components, "node")
        edges = _verified(
            generate_pairs(members, fingerprints, similarity.threshold),
            candidates,
            similarity.threshold,
        )
        components = stage_to_storage(
            relabel_components(components, connected_components(edges))
        )

    labelled = stage_to_storage(
        unique_texts.join(components, "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select(
            "digest",
            "doc_id",
            "copies",
            coalesce("component", "node").alias("component"),
        )
    )
    representative = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("leader")
    clusters = (
        labelled.groupBy("component")
        .agg(representative, F.sum("copies").alias("class_size"))
        .where("class_size > 1")
    )
    return stage_to_storage(
        salted_join(
            labelled, stage_to_storage(clusters), ["component"], counted="class_size"
        ).selectExpr(
            "digest",
            "leader.doc_id AS class_id",
            "class_size",
            "digest = leader.digest AS leading_text",
        )
    )


def _compute_lsh_buckets(
    shingle_sets: WeightedSets, similarity: SimilarityConfig
) -> np.ndarray:
    return hash_bands(
        compute_signatures(
            shingle_sets, similarity.bands * similarity.band_length, similarity.seed
        ),
        similarity.bands,
    )


def _shingle_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, WeightedSets]]:
    """Yield batches with their weighted shingles, sized to bound the memory used by DartMinHash darts.

    Even the shortest text needs darts for every signature coordinate, hence the per-row overhead.
    """
    for batch in rebatch_by_text_bytes(
        batches, row_bytes=64 + 16 * similarity.bands * similarity.band_length
    ):
        yield batch, build_weighted_shingles(batch["text"], similarity.shingle_words)


def _add_lsh_buckets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, shingle_sets in _shingle_batches(similarity, batches):
        yield batch.drop_columns("text").append_column(
            "buckets", to_vectors(_compute_lsh_buckets(shingle_sets, similarity))
        )


def _compute_fingerprints(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, shingle_sets in _shingle_batches(similarity, batches):
        bands = to_vectors(
            _compute_lsh_buckets(shingle_sets, similarity).astype(np.int32)
        )
        yield pa.record_batch(
            {"node": batch["node"], "bands": bands, **build_fingerprints(shingle_sets)}
        )


def _sample_candidate_pairs(
    members: DataFrame, fingerprints: DataFrame, threshold: float
) -> DataFrame:
    """Sample at most two candidate pairs per node from its blocks across all its buckets."""
    block = _block(ceil(col("crowd") / TEXTS_PER_BLOCK.of(members.sparkSession)))
    tiles = members.join(fingerprints.drop("bands"), "node").withColumns(
        {"block": block, "low": block, "high": block}
    )
    sampled = (
        _sort_by_tile(tiles)
        .mapInArrow(
            partial(_sample_neighbours, threshold), "node long, other long, draw long"
        )
        .groupBy("node", pmod("draw", lit(2)))
        .agg(min_by("other", "draw").alias("other"))
    )
    pairs = sampled.select(
        least("node", "other").alias("a"), greatest("node", "other").alias("b")
    ).distinct()
    return pairs.selectExpr("a AS left_node", "b AS right_node", "a", "b")


def _find_remaining_pairs(
    members: DataFrame, fingerprints: DataFrame, threshold: float
) -> DataFrame:
    """Return all candidate pairs of nodes that share a bucket but are still in different components.

    A bucket's largest component gets dedicated blocks, numbered after the other blocks. They are paired with the other
    blocks but not with each other, so a large group of duplicates with a few outliers takes linear time.
    """
    texts_per_block = TEXTS_PER_BLOCK.of(members.sparkSession)
    node_weights = fingerprints.select(
        "node",
        "component",
        (1 + floor(col("size") / _LONG_TEXT_THRESHOLD)).alias("load"),
    )
    multi_component_buckets = stage_to_storage(
        members.join(node_weights, "node")
        .groupBy("bucket", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(struct("load", "component")).alias("largest"),
            F.sum("load").alias("load"),
        )
        .where("load > largest.load")
        .select(
            "bucket",
            "load",
            col("largest.component").alias("main"),
            ceil(col("largest.load") / texts_per_block).alias("main_blocks"),
            ceil((col("load") - col("largest.load")) / texts_per_block).alias(
                "other_blocks"
            ),
        )
    )
    in_main = col("component") == col("main")
    other_blocks = col("other_blocks")
    n_partner_blocks = when(in_main, other_blocks).otherwise(
        other_blocks + col("main_blocks")
    )
    tiles = (
        salted_join(members, multi_component_buckets, ["bucket"], counted="load")
        .join(fingerprints, "node")
        .withColumn(
            "block",
            when(in_main, other_blocks + _block(col("main_blocks"))).otherwise(
                _block(other_blocks)
            ),
        )
        .withColumn("partner", explode(sequence(lit(0), n_partner_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )
    schema = "left_node long, right_node long, a long, b long"
    return _sort_by_tile(tiles, "bands").mapInArrow(
        partial(_emit_candidate_pairs, threshold), schema
    )


def _block(n_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "node"), n_blocks)


def _sort_by_tile(tiles: DataFrame, *extra_columns: str) -> DataFrame:
    """Repartition by tile and sort by tile and block. The row order within a block varies by bucket."""
    rows = tiles.select(
        *_TILE_KEYS, "block", "node", "component", "size", "parity", *extra_columns
    )
    return rows.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block", xxhash64("node", "bucket")
    )


def _prefilter_pairs(
    tiles: pa.RecordBatch, threshold: float, reach: int | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the cross-component pairs in each tile that pass the similarity prefilter."""
    bucket, low, high, block, component, sizes = (
        tiles[name].to_numpy() for name in (*_TILE_KEYS, "block", "component", "size")
    )

    def find_run_ends(*keys: np.ndarray) -> np.ndarray:
        starts, lengths = find_runs(*keys)
        return np.repeat(starts + lengths, lengths)

    rows = np.arange(len(tiles))
    first_partner = np.where(
        low == high, rows + 1, find_run_ends(bucket, low, high, block)
    )
    n_partners = (find_run_ends(bucket, low, high) - first_partner).clip(0, reach)
    for chunk in slice_by_weight(n_partners, 2**18):
        a = np.repeat(rows[chunk], n_partners[chunk])
        b = concat_ranges(first_partner[chunk], n_partners[chunk])
        is_cross_component = component[a] != component[b]
        a = a[is_cross_component]
        b = b[is_cross_component]
        is_candidate = may_be_similar(sizes, tiles["parity"], a, b, threshold)
        yield a[is_candidate], b[is_candidate]


def _sample_neighbours(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node's candidate neighbours with the lowest even and the lowest odd pair hash (``draw``)."""
    for tiles in rebatch_by_group(batches, _TILE_KEYS):
        nodes = tiles["node"].to_numpy()
        for a, b in _prefilter_pairs(tiles, threshold, _INITIAL_WINDOW_SIZE):
            node = nodes[np.concatenate([a, b])]
            neighbour = nodes[np.concatenate([b, a])]
            pair_hash = mix_hash64(
                mix_hash64(node.view(np.uint64)) + neighbour.view(np.uint64)
            ).view(np.int64)
            order = np.lexsort((pair_hash, pair_hash & 1, node))
            selected = order[find_runs(node[order], pair_hash[order] & 1)[0]]
            yield pa.record_batch(
                {
                    "node": node[selected],
                    "other": neighbour[selected],
                    "draw": pair_hash[selected],
                }
            )


def _emit_candidate_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each candidate pair only once, from the bucket of its first matching band."""
    for tiles in rebatch_by_group(batches, _TILE_KEYS):
        bucket, node, component = (
            tiles[name].to_numpy() for name in ("bucket", "node", "component")
        )
        bands = tiles["bands"].flatten().to_numpy().reshape(len(tiles), -1)
        for a, b in _prefilter_pairs(tiles, threshold, reach=None):
            is_first_match = bands[a, (bands[a] == bands[b]).argmax(axis=1)] == bucket[
                a
            ].astype(np.int32)
            a, b = a[is_first_match], b[is_first_match]
            a, b = np.where(node[a] < node[b], [a, b], [b, a])
            yield pa.record_batch(
                {
                    "left_node": node[a],
                    "right_node": node[b],
                    "a": component[a],
                    "b": component[b],
                }
            )


def _verified(pairs: DataFrame, candidates: DataFrame, threshold: float) -> DataFrame:
    """Return the components ``a`` and ``b`` of the node pairs whose shingles meet the similarity threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_similar = [
                are_similar(a.as_py(), b.as_py(), threshold)
                for a, b in zip(batch["left"], batch["right"])
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    for side in ("left", "right"):
        shingles = candidates.select(
            col("node").alias(f"{side}_node"), col("shingles").alias(side)
        )
        pairs = pairs.join(shingles, f"{side}_node")
    return pairs.select("a", "b", "left", "right").mapInArrow(verify, "a long, b long")
