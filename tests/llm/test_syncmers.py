"""Test syncmer anchor selection, fingerprint similarity and shared passage detection."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm.syncmers import (
    SyncmerConfig,
    compare_texts,
    compute_fingerprints,
    fingerprint_similarity,
    find_shared_passages,
    hash_kmers,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

SMALL_SYNCMERS = SyncmerConfig(k=9, s=3)


def get_anchor_positions_and_hashes(text):
    anchors = SMALL_SYNCMERS.anchors(text)
    return list(zip(np.cumsum(anchors["gap"]).tolist(), anchors["hash"].tolist()))


@given(
    st.text("ab😀 ", min_size=14, max_size=60), st.text(max_size=9), st.text(max_size=9)
)
def test_anchors_are_closed_syncmers_regardless_of_context(text, prefix, suffix):
    smer_hashes = [
        hash_kmers(text[pos : pos + 3], 3)[0] for pos in range(len(text) - 2)
    ]
    expected = [
        pos
        for pos in range(len(text) - 8)
        if min(smer_hashes[pos : pos + 7]) in (smer_hashes[pos], smer_hashes[pos + 6])
    ]
    assert [
        pos for pos, _ in get_anchor_positions_and_hashes(text)
    ] == expected and np.diff([0, *expected]).max() <= 6
    assert {
        (len(prefix) + pos, anchor_hash)
        for pos, anchor_hash in get_anchor_positions_and_hashes(text)
    } <= set(get_anchor_positions_and_hashes(prefix + text + suffix))


def test_similarity_reflects_overlap_and_shared_passages_are_located():
    rng = random.Random(1)
    prefix, passage, suffix = (generate_prose(rng, 900)[:3000] for _ in range(3))
    pair_df = table("text string, other string", [(prefix + passage, passage + suffix)])
    fingerprint_cols = ("fingerprint", "other_fingerprint")
    compared_df = compare_texts(pair_df, ["other"])
    similarity, recomputed_similarity, passages = compared_df.select(
        "near_other",
        fingerprint_similarity(*fingerprint_cols),
        find_shared_passages(*fingerprint_cols),
    ).first()
    assert similarity == recomputed_similarity == pytest.approx(1 / 3, abs=0.05)
    longest = max(passages, key=lambda match: match.length)
    assert (
        longest.start - longest.other_start == 3000
        and longest.other_start < 24
        and longest.length > 2900
    )


def test_edge_case_texts_match_themselves_and_differ_from_each_other():
    fingerprints = [
        row.fingerprint
        for row in collect_sorted_by_id(
            compute_fingerprints(
                with_conflicting_columns(documents(EDGE_CASE_TEXTS * 2))
            )
        )
    ]
    assert (
        fingerprints[:2] == ["", ""]
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 1
    )
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    schema = "doc_id long, text string, same string, other string, near_same int"
    input_df = table(
        schema, [(None, text, text, "?", 5) for text in EDGE_CASE_TEXTS * 2]
    )
    assert collect_sorted_rows(
        compare_texts(input_df, ["same", "other"]), "near_same", "near_other"
    ) == [(1, 0)] * len(fingerprints)
    assert compute_fingerprints(documents([])).collect() == []


def test_short_texts_with_half_overlap_have_nonzero_similarity():
    rng, rows = random.Random(2), []
    for length in [*range(3, 130)] * 5:
        text, filler = generate_prose(rng, 200)[:length], "#" * (length // 2)
        rows += [
            (text, text[: -len(filler)] + filler, "#" * length),
            (text, text[len(filler) :] + filler, "#"),
        ]
    compared_df = compare_texts(
        table("text string, edited string, unrelated string", rows),
        ["edited", "unrelated"],
    )
    fingerprint_cols = ("fingerprint", "edited_fingerprint")
    result_df = compared_df.select(
        "near_unrelated",
        "near_edited",
        fingerprint_similarity(*fingerprint_cols),
        find_shared_passages(*fingerprint_cols),
    )
    for (
        unrelated_similarity,
        edited_similarity,
        recomputed_similarity,
        passages,
    ) in result_df.collect():
        assert (
            0 == unrelated_similarity < edited_similarity == recomputed_similarity
            and passages
        )


def test_short_texts_of_different_lengths_are_compared_on_common_tiers():
    text = generate_prose(random.Random(3), 200)
    pairs_df = table(
        "text string, half string",
        [(text[: 2 * length], text[:length]) for length in range(2, 130)],
    )
    assert all(
        0 < row.near_half < 1 for row in compare_texts(pairs_df, ["half"]).collect()
    )
