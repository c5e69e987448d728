"""Test apportionment against sequential seat allocation, and data mixes against their target sizes."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from ledgerloom.llm.apportionment import allocate_sainte_lague
from ledgerloom.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows, table

SCHEMA = "doc_id long, text string, source string"


def reference_apportionment(votes, total_seats):
    seats = [0] * len(votes)
    for _ in range(total_seats):
        seats[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
            )
        ] += 1
    return seats


def reference_capped_targets(sizes, weights):
    capped = set()
    while True:
        remaining = sum(sizes.values()) - 3 * sum(sizes[source] for source in capped)
        scale = remaining / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        if not (
            over_cap := {
                source
                for source in sizes.keys() - capped
                if scale * weights[source] > 3 * sizes[source]
            }
        ):
            return {
                source: (
                    3 * sizes[source] if source in capped else scale * weights[source]
                )
                for source in sizes
            }
        capped |= over_cap


@pytest.mark.usefixtures("as_if_large")
def test_allocates_seats_to_highest_quotients():
    rng = random.Random(1)
    elections = [
        ([5, 5, 5], 4),
        ([9], 0),
        ([0, 7], 3),
        ([1000] + [7] * 60, 100),
        ([1000] + [8] * 60, 100),
    ]
    elections += [
        (
            [rng.randrange(1, 10**6) for _ in range(rng.randint(1, 12))],
            rng.randrange(300),
        )
        for _ in range(20)
    ]
    rows = [
        (election, party, party_votes, sum(votes), total_seats, len(votes))
        for election, (votes, total_seats) in enumerate(elections)
        for party, party_votes in enumerate(votes)
    ]
    parties_df = table(
        "election int, party int, claim long, claims long, house long, rivals long",
        rows,
    )
    allocated_df = allocate_sainte_lague(parties_df, "party", ["election"])
    actual = [
        seats
        for *_, seats in collect_sorted_rows(allocated_df, "election", "party", "seats")
    ]
    assert actual == [
        seats
        for votes, total_seats in elections
        for seats in reference_apportionment(votes, total_seats)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_skewed_small_empty_and_null_sources_meet_targets_regardless_of_partitioning():
    rng = random.Random(2)
    doc_counts = {"": 60, "B": 900, "a": 3, "\uffff": 40, "😀": 200, None: 150}
    rows = [
        ("w " * rng.randrange(400), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows += [(text, "B") for text in EDGE_CASE_TEXTS] + [(None, "empty")]
    docs_df = with_conflicting_columns(
        table(SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    )
    plan_df = plan_mix(docs_df, MixConfig(shard_documents=50))
    plan_rows = collect_sorted_by_id(plan_df)
    sizes = Counter()
    sampled_words = Counter()
    for (text, source), row in zip(rows, plan_rows, strict=True):
        assert (
            row.size == len((text or "").encode().split())
            and 0 <= row.taken <= 3 * row.size
        )
        sizes[source] += row.size
        sampled_words[source] += row.taken
    targets = reference_capped_targets(
        sizes, {"": 1, "B": 2, "a": 3, "empty": 1, "\uffff": 2, "😀": 3, None: 1}
    )
    assert [row.target for row in plan_rows] == pytest.approx(
        [targets[source] for _, source in rows]
    )
    assert [row.source_size for row in plan_rows] == [
        sizes[source] for _, source in rows
    ]
    assert (
        sampled_words == pytest.approx(targets, abs=2 * MixConfig.block_words)
        and targets["a"] == 3 * sizes["a"]
    )
    assert (
        collect_sorted_by_id(
            plan_mix(docs_df.repartition(5), MixConfig(shard_documents=50))
        )
        == plan_rows
    )
    assert "Python" not in get_executed_plan(plan_df)


def test_mix_upsamples_and_downsamples_whole_rows_by_source_weight():
    rows = (
        [(None, "a b", None)] * 8
        + [(1, "c d", "books")] * 2
        + [(2, "e f", "unnamed")] * 2
        + [(3, None, "books")]
    )
    docs_df = with_conflicting_columns(table(SCHEMA, rows))
    mixed_df = mix_documents(docs_df, MixConfig({"books": 1, None: 1}, block_words=2))
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "text", "copies")) == {
        (None, "a b", "copies"): 6,
        (1, "c d", "copies"): 6,
    }


@pytest.mark.parametrize(
    "mistake", [{"weights": ()}, {"weights": {"a": -1}}, {"block_words": 0}]
)
def test_rejects_invalid_mix_config(mistake):
    with pytest.raises(ValueError, match="recipe"):
        MixConfig(**mistake)
