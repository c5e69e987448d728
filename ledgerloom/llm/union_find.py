"""Connected components using distributed union-find.

Each task runs union-find on the edges in its partition. A node that appears in several partitions connects
their local components, and those connections form the much smaller edge set of the next iteration. Two
iterations that choose roots by the same node priority collapse a star of any size. Priorities are then
reseeded, so that even a long chain shrinks by a constant factor.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, expr

from ledgerloom.llm.tasks import materialize_stage
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.skew import join_skewed


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(one, other)`` with its ``component``, the smallest id reachable from it.

    Edges are partitioned by ``one``, so put high-degree nodes in ``other`` to avoid skew.
    """
    leader_mappings = []
    while True:
        priority = partial(_node_priority, draw=len(leader_mappings) // 2)
        partitioned_df = edges_df.groupBy("one").agg(
            explode(collect_set("other")).alias("other")
        )
        prioritized_df = partitioned_df.select(
            "one",
            "other",
            *alias_columns(
                own_priority=priority("one"), other_priority=priority("other")
            ),
        )
        roots_df = (
            prioritized_df.mapInArrow(_union_partition_edges, "node long, root long")
            .groupBy("node")
            .agg(
                expr(f"min_by(root, {priority('root')}) AS leader"),
                collect_set("root").alias("roots"),
            )
        )
        stage = materialize_stage(roots_df, ties="count_if(size(roots) > 1)")
        leader_mappings.append(stage.frame.select("node", "leader"))
        if not stage.totals["ties"]:
            break
        edges_df = stage.frame.selectExpr(
            "explode(roots) AS one", "leader AS other"
        ).filter("one <> other")
    leaders_df = leader_mappings.pop()
    for previous_df in reversed(leader_mappings):
        joined_df = join_skewed(
            previous_df, leaders_df.toDF("leader", "final"), ["leader"], "left"
        )
        leaders_df = joined_df.selectExpr("node", "coalesce(final, leader) AS leader")
    leaders_df = materialize_stage(leaders_df).frame if leader_mappings else leaders_df
    component_ids_df = leaders_df.groupBy("leader").agg(
        F.min("node").alias("component")
    )
    return materialize_stage(
        join_skewed(leaders_df, component_ids_df, ["leader"]).select(
            "node", "component"
        )
    ).frame


def find_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Run union-find on edges between nodes in ``range(num_nodes)``, and return the smallest id in each node's set."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent


def _node_priority(node: str, draw: int) -> str:
    """Return SQL for a unique node priority: the id at first, as edges tend to point to small ids, then a seeded hash."""
    return f"xxhash64({draw}, {node})" if draw else node


def _union_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        src, dst, *priorities = (
            column.to_numpy() for column in pa.Table.from_batches(all_batches).columns
        )
        # The hash is one-to-one on 64-bit ids, so ranking the priorities gives each id a unique dense index.
        _, first_seen, ranks = np.unique(
            np.concatenate(priorities), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([src, dst])[first_seen]
        yield pa.record_batch(
            {"node": nodes, "root": nodes[find_roots(*np.split(ranks, 2), len(nodes))]}
        )
