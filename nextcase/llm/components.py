"""Connected components by iterative local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, struct

from nextcase.limits import Limit
from nextcase.llm.batches import mix_hash64
from nextcase.llm.staging import stage_to_storage
from nextcase.operators.joins import salted_join

# Number of edges a task contracts at a time. Affects speed and memory use, not results.
MAX_EDGES_IN_MEMORY = Limit("spark.nextcase.llm.linksInMemory", 1_000_000)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in ``edges``, whose endpoints are the integer columns ``a`` and ``b``.

    A component is identified by one of its nodes. Each task contracts its edges into star graphs. A node that appears
    in several stars connects their centres, and those connections become the edges of the next level. Each level is
    expected to remove at least a quarter of the nodes. A task can process any subset of the edges, so the edges of a
    high-degree node may be split across tasks. Each level is staged to storage, and iteration stops once the remaining
    edges can be contracted in a single batch.
    """
    max_edges = MAX_EDGES_IN_MEMORY.of(edges.sparkSession)
    parents = []
    while not parents or edges.count() > max_edges:
        both_directions = array(
            struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
        )
        stars = stage_to_storage(
            edges.distinct()
            .select(inline(both_directions))
            .hint("rebalance", "a")
            .mapInArrow(
                partial(_contract_edges, len(parents), max_edges),
                "node long, centre long",
            )
            .repartition("node")
            .distinct()
            .withColumn("component", F.min("centre").over(Window.partitionBy("node")))
        )
        parents.append(stars.where("centre = component").select("node", "component"))
        edges = stars.where("centre != component").selectExpr(
            "centre AS a", "component AS b"
        )

    final_stars = edges.repartition(1).mapInArrow(
        partial(_contract_edges, len(parents), max_edges), "node long, centre long"
    )
    labels = final_stars.withColumnRenamed("centre", "component")
    for level_parents in reversed(parents):
        labels = relabel_components(level_parents, labels)
    return labels


def relabel_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each ``component`` in ``df`` that matches a node in ``labels`` with that node's component."""
    component_mapping = labels.selectExpr("node AS component", "component AS merged")
    joined = salted_join(df, component_mapping, ["component"], "left")
    return joined.withColumn("component", coalesce("merged", "component")).select(
        *df.columns
    )


def _contract_edges(
    level: int, max_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        edge_count += len(batch)
        if edge_count >= max_edges:
            yield _build_star_edges(np.hstack(buffer), level)
            buffer, edge_count = [], 0
    if edge_count:
        yield _build_star_edges(np.hstack(buffer), level)


def _build_star_edges(edges: np.ndarray, level: int) -> pa.RecordBatch:
    """Map each node to the centre of its component in ``edges``: the node with the lowest hash, seeded by ``level``."""
    endpoints = edges.ravel()
    _, first_indices, inverse = np.unique(
        mix_hash64(mix_hash64(endpoints.view(np.uint64)) + np.uint64(level)), True, True
    )
    nodes = endpoints[first_indices]
    parents = np.arange(len(first_indices))
    a, b = inverse.reshape(2, -1)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        unmerged = parents[a] != parents[b]
        a, b = parents[a[unmerged]], parents[b[unmerged]]
    return pa.record_batch({"node": nodes, "centre": nodes[parents]})
