"""Connected components: in-memory for small graphs and distributed for large ones."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.workspace import materialize

EDGES_PER_TASK = 2**18


def find_min_reachable_nodes(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node id reachable from each node. Ids must be in ``[0, n_nodes)``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign a component ``label`` to every ``node`` in the edge list (``left``, ``right``).

    Each iteration gives the nodes new random ranks. Within each chunk of about ``edges_per_task``
    edges, every node is labelled with the lowest-ranked node it can reach. Nodes with the same
    lowest-ranked label across chunks are then merged. This contracts any graph by a constant factor
    (Łącki, Mirrokni and Włodarczyk, 2018) and repeats until no node has conflicting labels. Edges
    are never grouped by node, so a high-degree node costs no more than its individual edges.
    """
    node_type = edges.schema["left"].dataType.simpleString()
    label_mappings = []
    label_partition = partial(_label_local_components, edges_per_task)
    for iteration in count():
        rank_cols = [
            F.xxhash64(side, F.lit(iteration)).alias(f"{side}_lot")
            for side in ("left", "right")
        ]
        local_labels = (
            edges.select("left", "right", *rank_cols)
            .coalesce(edges.count() // edges_per_task + 1)
            .mapInArrow(
                label_partition, f"node {node_type}, lot long, label {node_type}"
            )
        )
        min_labels = local_labels.groupBy("node").agg(
            F.min(F.struct("lot", "label"))["label"].alias("label"),
            (F.min("label") != F.max("label")).alias("disputed"),
        )
        merged_labels = materialize(min_labels, "merges")
        label_mappings.append(merged_labels.drop("disputed"))
        if merged_labels.filter("disputed").isEmpty():
            break
        edges = materialize(_contract_edges(edges, label_mappings[-1]), "edges")
    labels = label_mappings.pop()
    for previous_labels in reversed(label_mappings):
        labels = previous_labels.join(
            labels.toDF("label", "later"), "label", "left"
        ).select("node", F.coalesce("later", "label").alias("label"))
    return labels


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _label_local_components(
    portion: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches, portion):
        endpoints = pa.concat_arrays(
            [batch["left"], batch["right"]]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        node_indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[node_indices] = np.concatenate([batch["left_lot"], batch["right_lot"]])
        order = np.argsort(ranks)
        left, right = np.split(np.argsort(order)[node_indices], 2)
        roots = order[find_min_reachable_nodes(left, right, len(nodes))]
        yield pa.record_batch(
            {"node": nodes.take(order), "lot": ranks[roots], "label": nodes.take(roots)}
        )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        edges.join(labels.toDF("left", "one"), "left")
        .join(labels.toDF("right", "other"), "right")
        .filter(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("left"),
            F.greatest("one", "other").alias("right"),
        )
        .distinct()
    )
