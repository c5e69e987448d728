"""Near-duplicate detection: SuperMinHash LSH candidates, exact Jaccard verification and union-find clustering.

The result is the same as comparing all pairs within each LSH bucket, but no bucket is expanded into pairs:

1. Documents with identical shingle sets are collapsed into a single node up front.
2. Each bucket member is compared only with the bucket's pivot. This resolves nearly all components, of any size.
3. If a bucket still spans several components, members outside the largest are compared with the rest in block
   pairs of bounded size. Each member is shuffled as its symmetric difference from the pivot, which is enough to
   compute the exact overlap of any two members. A block pair emits only the edges needed to connect its components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from ledgerloom.llm.corpus import text_of
from ledgerloom.llm.superminhash import SKETCH_TYPE, SimilarityConfig
from ledgerloom.llm.tasks import make_batch_udf, make_scalar_udf, materialize_stage
from ledgerloom.llm.union_find import find_connected_components, find_roots
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.skew import SkewedKey, join_skewed

MEMBERS_PER_BLOCK = 1_024
# This many differing shingles count as one extra member of a block, which bounds a block pair's size in bytes.
_SHINGLES_PER_MEMBER = 1_024
_MIN_BLOCK_FRACTION = 0.125
_SETS_PER_SLICE = 2_000
_COLUMN_BATCH_SIZE = 2_048


def find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_members: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. Words are
    split on ASCII whitespace, and ASCII case is ignored. A text that is null or has no words matches nothing.
    A row with a null id also matches nothing: it has a null component and is kept. Each id should identify one
    text: duplicate rows get the same result, and if an id has several texts, only the maximum is checked for near
    duplicates. Other columns are ignored. ``block_members`` sets the block size and does not affect the result.
    """
    texts = docs.select(
        col("doc_id").cast("long"), text_of().cast("binary").alias("text")
    )
    sketch_udf = make_batch_udf(similarity.sketches, SKETCH_TYPE)
    sketches = materialize_stage(
        texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    ).frame
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = materialize_stage(
        valid_sketches.groupBy("digest").agg(
            *alias_columns(node="min(doc_id)", buckets="first(buckets)")
        )
    ).frame

    members = _get_bucket_members(nodes)
    shingle_sets = _build_shingle_sets(texts, members, similarity)
    comparisons = _compare_with_pivots(members, shingle_sets, similarity)
    components = find_connected_components(
        comparisons.filter("is_linked").selectExpr("node AS one", "pivot AS other")
    )
    merges = find_connected_components(
        _find_remaining_edges(
            members, comparisons, components, shingle_sets, similarity, block_members
        )
    )

    digest_components = nodes.join(components, "node", "left").selectExpr(
        "digest", "coalesce(component, node) AS component"
    )
    with_merges = SkewedKey(components, ["component"]).join(
        digest_components, merges.toDF("component", "merged"), "left"
    )
    final_components = with_merges.selectExpr(
        "digest", "coalesce(merged, component) AS smallest"
    )
    return (
        join_skewed(sketches.drop("buckets"), final_components, ["digest"], "left")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "if(doc_id IS NULL, NULL, coalesce(smallest, doc_id)) AS component_id",
        )
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` keeps, with all their columns, deduplicated by non-null id."""
    groups = find_duplicate_groups(docs, similarity).filter("doc_id IS NOT NULL")
    id_flags = groups.groupBy("doc_id").agg(
        *alias_columns(kept="bool_and(kept)", is_repeated="count(*) > 1")
    )
    duplicate_ids = materialize_stage(
        id_flags.filter("is_repeated OR NOT kept"), repeated="count_if(kept)"
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = rows.join(
        duplicate_ids.frame.hint("shuffle_hash"), "doc_id", "left_anti"
    )
    if duplicate_ids.totals["repeated"]:
        repeated_rows = rows.join(
            duplicate_ids.frame.filter("kept"), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            repeated_rows.groupBy("doc_id").agg(expr("max_by(row, to_json(row))"))
        )
    return deduplicated.select("row.*")


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the non-pivot members of each ``bucket``. The ``pivot`` is the bucket's smallest node id."""
    entries = nodes.selectExpr("explode(buckets) AS bucket", "node")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(*alias_columns(pivot="min(node)", bucket_size="count(*)"))
        .filter("bucket_size > 1")
    )
    return materialize_stage(
        join_skewed(entries, shared_buckets, ["bucket"]).filter("node <> pivot")
    ).frame


def _build_shingle_sets(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute full shingle sets for candidates only. Sets are twice the size of texts, so the first pass stores none."""
    candidate_ids = members.selectExpr(
        "explode(array(node, pivot)) AS doc_id"
    ).distinct()
    candidate_rows = texts.join(
        candidate_ids.hint("shuffle_hash"), "doc_id", "left_semi"
    )
    candidate_texts = candidate_rows.groupBy("doc_id").agg(F.max("text").alias("text"))
    shingles_udf = make_scalar_udf(
        lambda text: similarity.shingles(text).view(np.int64), "array<long>"
    )
    return materialize_stage(
        candidate_texts.select(
            *alias_columns(node="doc_id", shingles=shingles_udf("text"))
        )
    ).frame


def _compare_with_pivots(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each distinct (node, pivot) pair. The ``difference`` is stored only if they share a bucket with a third node."""
    pairs = materialize_stage(
        members.groupBy("node", "pivot").agg(F.max("bucket_size").alias("bucket_size"))
    ).frame
    pivot_key = SkewedKey(pairs, ["pivot"], _SETS_PER_SLICE)
    paired_sets = pivot_key.join(
        pairs.join(shingle_sets, "node"), shingle_sets.toDF("pivot", "pivots")
    ).withColumn(
        "difference",
        expr("concat(array_except(shingles, pivots), array_except(pivots, shingles))"),
    )
    is_linked = similarity.holds(
        expr("bigint(size(shingles)) + size(pivots)"), F.size("difference")
    )
    columns = alias_columns(
        size="size(shingles)",
        is_linked=is_linked,
        difference="if(bucket_size > 2, difference, NULL)",
    )
    return materialize_stage(
        paired_sets.select(
            "node", "pivot", *columns, F.size("difference").alias("distance")
        )
    ).frame


def _find_remaining_edges(
    members: DataFrame,
    comparisons: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    block_members: int,
) -> DataFrame:
    """Return edges between components that have near duplicates in the same bucket but were not connected by a pivot."""
    weight_expr = f"(1 + distance / {_SHINGLES_PER_MEMBER}) / {block_members}"
    weighted_nodes = comparisons.join(components, "node", "left").select(
        "node",
        "pivot",
        *alias_columns(component="coalesce(component, node)", weight=weight_expr),
    )
    weighted_members = materialize_stage(
        members.filter("bucket_size > 2").join(weighted_nodes, ["node", "pivot"])
    ).frame
    block_assignments = materialize_stage(
        _assign_blocks(weighted_members), crowded="count_if(outer_blocks > 1)"
    )
    unresolved = block_assignments.frame
    if block_assignments.totals["crowded"]:
        large_buckets = unresolved.filter("outer_blocks > 1")
        candidates = large_buckets.join(
            _find_prunable_members(large_buckets, shingle_sets, similarity),
            "node",
            "left_anti",
        )
        unresolved = unresolved.filter("outer_blocks = 1").unionByName(
            _assign_blocks(materialize_stage(candidates).frame)
        )
    partner_expr = "explode(sequence(0, if(block < outer_blocks, blocks, outer_blocks) - 1)) AS partner"
    return (
        unresolved.join(comparisons, ["node", "pivot"])
        .selectExpr("bucket", "block", "component", "size", "difference", partner_expr)
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .groupBy("bucket", "low", "high")
        .applyInArrow(
            lambda block_pair: _compare_block_pair(similarity, block_pair),
            "one long, other long",
        )
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Filter to buckets with multiple components, and hash-partition their members by assigning a ``block``.

    The first ``outer_blocks`` blocks hold the members outside the largest component. The inner blocks need not be
    compared with each other, and can be as small as the outer side without its replicated rows dominating the shuffle.
    """
    members = members.select("bucket", "node", "pivot", "component", "weight")
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    layouts = component_weights.groupBy("bucket").agg(
        *alias_columns(
            groups="count(*)",
            largest="max(struct(weight, component)).component",
            outer_blocks="ceil(sum(weight) - max(weight))",
            inner_blocks=f"ceil(max(weight) / least(1, greatest({_MIN_BLOCK_FRACTION}D, sum(weight) - max(weight))))",
        )
    )
    block_expr = "if(component = largest, outer_blocks + pmod(hash(node), inner_blocks), pmod(hash(node), outer_blocks))"
    # AQE can split a skewed partition of this join only if neither side ends in an aggregation.
    return join_skewed(
        members, materialize_stage(layouts.filter("groups > 1")).frame, ["bucket"]
    ).select(
        *members.columns,
        "outer_blocks",
        *alias_columns(blocks="outer_blocks + inner_blocks", block=block_expr),
    )


def _find_prunable_members(
    large_buckets: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find members of large buckets that share too few shingles with other components to reach the threshold.

    A passage quoted by many otherwise different documents fills a bucket with such members. Counting the shingles
    exclusive to each component rules them out in linear time, without any block comparisons.
    """
    member_sets = (
        large_buckets.select("node", "component").distinct().join(shingle_sets, "node")
    )
    occurrences = member_sets.selectExpr(
        "node", "component", "bigint(size(shingles)) AS size", "shingles"
    ).selectExpr("node", "component", "size", "explode(shingles) AS shingle")
    exclusive_shingles = (
        occurrences.groupBy("shingle")
        .agg(expr("min(component) = max(component) AS is_private"))
        .filter("is_private")
    )
    exclusive_counts = (
        join_skewed(occurrences, exclusive_shingles, ["shingle"], "left_semi")
        .groupBy("node", "size")
        .count()
    )
    return exclusive_counts.filter(
        f"100 * (size - count) < {similarity.percent} * size"
    ).select("node")


def _compare_block_pair(similarity: SimilarityConfig, block_pair: pa.Table) -> pa.Table:
    """Compare a block with itself or another block of its bucket, and return a spanning forest of their components."""
    block, low, high, size = (
        block_pair[name].to_numpy().astype(np.int64)
        for name in ("block", "low", "high", "size")
    )
    components, labels = np.unique(
        block_pair["component"].to_numpy(), return_inverse=True
    )
    differences = block_pair["difference"].combine_chunks()
    pivot_distances = differences.value_lengths().to_numpy()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    pair_distances = (
        pivot_distances[left, None]
        + pivot_distances[right]
        - 2 * _count_intersections(differences, labels, left, right)
    )
    left_matches, right_matches = np.nonzero(
        similarity.holds(size[left, None] + size[right], pair_distances)
    )
    roots = components[
        find_roots(
            labels[left[left_matches]], labels[right[right_matches]], len(components)
        )
    ]
    return pa.table(
        {"one": components[components != roots], "other": roots[components != roots]}
    )


def _count_intersections(
    lists: pa.ListArray, labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between left and right lists of different components, using matrix multiplication."""
    values = lists.flatten().to_numpy()
    order = np.argsort(values)
    values = values[order]
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())[order]
    shared_values = np.unique(
        values[1:][
            (values[1:] == values[:-1]) & (labels[rows[1:]] != labels[rows[:-1]])
        ]
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_values), _COLUMN_BATCH_SIZE):
        batch = shared_values[start : start + _COLUMN_BATCH_SIZE]
        span = slice(
            values.searchsorted(batch[0]), values.searchsorted(batch[-1], "right")
        )
        columns = batch.searchsorted(values[span])
        in_batch = batch[columns] == values[span]
        incidence = np.zeros((len(lists), len(batch)), np.float32)
        incidence[rows[span][in_batch], columns[in_batch]] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
