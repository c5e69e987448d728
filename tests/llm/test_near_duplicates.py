"""Test duplicate groups against a brute-force pairwise comparison, and SuperMinHash against its definition."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from ledgerloom.llm.near_duplicates import drop_duplicates, find_duplicate_groups
from ledgerloom.llm.superminhash import SimilarityConfig, compute_signatures
from ledgerloom.llm.union_find import find_connected_components
from ledgerloom.session import settings_applied
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_sample_rows,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table


def brute_force_duplicate_groups(texts, shingle_size, threshold_percent):
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {
                " ".join(words[start : start + shingle_size])
                for start in range(max(1, len(words) - shingle_size + 1))
            }
            - {""}
        )
    group_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted((len(left), len(right)))
        if (
            min_size
            and 100 * min_size >= threshold_percent * max_size
            and group_ids[i] != group_ids[j]
        ):
            if 100 * (overlap := len(left & right)) >= threshold_percent * (
                min_size + max_size - overlap
            ):
                min_id, max_id = sorted((group_ids[i], group_ids[j]))
                group_ids = [
                    min_id if group_id == max_id else group_id for group_id in group_ids
                ]
    return [
        (n, len(shingle_sets[n]), group_ids[n], group_ids[n] == n)
        for n in range(len(texts))
    ]


def mutate_words(rng, text, num_changes):
    words = text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def test_each_element_permutes_slots_and_early_termination_preserves_signatures():
    elements = np.random.default_rng(0).integers(0, 2**64, 300, np.uint64)
    element_signatures = compute_signatures(list(elements[:, None]), 24)
    assert (np.sort(element_signatures >> 32, axis=1) == np.arange(24)).all()
    set_signatures = compute_signatures([elements[:3], elements[:0], elements], 24)
    assert (set_signatures[0] == element_signatures[:3].min(axis=0)).all() and (
        set_signatures[2] == element_signatures.min(axis=0)
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(0, 2**64, (800, 20), np.uint64)
    estimates = (
        compute_signatures(list(unions[:, :15]), 128)
        == compute_signatures(list(unions[:, 5:]), 128)
    ).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.005)
        and estimates.var() < 0.65 * 0.25 / 128
    )


def test_sample_groups_match_reference_sql_and_brute_force(spark, data_dir):
    expected = run_reference_sql(data_dir, "documents", NEAR_DUPLICATE_GROUPS_SQL)
    assert expected == brute_force_duplicate_groups(
        [row["text"] for row in read_sample_rows(data_dir)], 3, 85
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_groups(spark, data_dir)) == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_near_threshold_clusters_chains_shared_passages_and_edge_cases():
    rng = random.Random(2)
    original = generate_prose(rng, 200)
    passage = generate_prose(rng, 150)
    chain = [generate_prose(rng, 150)]
    for _ in range(30):
        chain.append(mutate_words(rng, chain[-1], 3))
    variants = [mutate_words(rng, original, rng.randint(3, 5)) for _ in range(60)]
    mutated_variants = [mutate_words(rng, variant, 4) for variant in variants[::2]]
    texts_with_passage = [f"{passage} {generate_prose(rng, 40)}" for _ in range(40)]
    numbers = list(map(str, range(22)))
    at_and_below_threshold = [
        " ".join(numbers),
        " ".join(numbers[:19]),
        " ".join(numbers[4:]),
    ]
    texts = [
        *variants,
        *mutated_variants,
        *chain,
        *texts_with_passage,
        texts_with_passage[-1].upper() + " end",
        *[passage] * 90,
    ]
    texts += [*at_and_below_threshold, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    groups_df = find_duplicate_groups(
        documents(texts), SimilarityConfig(3, 85), block_members=12
    )
    assert collect_sorted_rows(groups_df) == brute_force_duplicate_groups(texts, 3, 85)


def test_links_duplicates_that_only_share_buckets_with_other_pivots():
    words = [f"w{n}" for n in range(60)]
    pivots = [
        " ".join(words + [f"p{n}x{extra}" for extra in range(14)]) for n in range(40)
    ]
    texts = [*pivots, " ".join([*words, "one"]), " ".join([*words, "other"])]
    actual = collect_sorted_rows(
        find_duplicate_groups(documents(texts), SimilarityConfig(1, 85))
    )
    assert actual == brute_force_duplicate_groups(texts, 1, 85) and actual[-1][2] == 40


def test_drop_duplicates_keeps_one_row_per_group_and_preserves_columns():
    rows = [
        (7, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (None, "a b"),
        (4, None),
        (5, None),
        (6, "c"),
    ]
    docs_df = with_conflicting_columns(table("doc_id long, text string", rows))
    deduplicated_df = drop_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "kept") for doc_id in (None, 3, 4, 5, 6)
    ]


def test_union_find_resolves_chain_and_star_graphs_across_partitions(spark):
    edges = [(n + 1, n) for n in range(-20, 100)] + [
        (n, 5000) for n in range(1000, 1300)
    ]
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_sorted_rows(
            find_connected_components(table("one long, other long", edges))
        )
    assert actual == [(n, -20) for n in range(-20, 101)] + [
        (n, 1000) for n in [*range(1000, 1300), 5000]
    ]
