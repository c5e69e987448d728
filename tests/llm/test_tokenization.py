"""Test the max-plus scan against SentencePiece, and token count statistics against directly computed values."""

import math
import os
import random
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ledgerloom.llm import queries, token_counts
from ledgerloom.llm.max_plus import find_best_path_states, encode_texts
from ledgerloom.llm.piece_model import DEFAULT_MODEL_FILE, load_piece_model
from ledgerloom.llm.tokenization import decode, encode
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

LONG_RUN_TEXTS = [
    "internationalization" * 9,
    " " * 61 + "a" + " " * 35,
    "=" * 83,
    "支店のサービス😀" * 9,
    "a" * 101,
    "<s><0x41>",
]


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text("  ▁\nthein.=é"), max_size=5))
def test_best_path_matches_bpe_encoding(model, library, texts):
    normalized = pa.array(
        [text and " " + text.replace("▁", " ") for text in texts], pa.string()
    )
    assert encode_texts(model, normalized).to_pylist() == [
        library.encode(text) for text in texts
    ]


@pytest.mark.parametrize("chunk_chars", [16, 37])
def test_chunk_boundaries_inside_words_and_runs_preserve_token_ids(
    model, library, data_dir, chunk_chars
):
    texts = [*LONG_RUN_TEXTS, *(row["text"] for row in read_sample_rows(data_dir)[:4])]
    assert [
        row.ids
        for row in collect_sorted_by_id(encode(documents(texts), model, chunk_chars))
    ] == library.encode(texts)


def test_unigram_model_selects_most_likely_path(model_file, data_dir, tmp_path):
    # Reuse the same vocabulary with synthetic scores.
    proto = ModelProto.FromString(model_file.read_bytes())
    rng = random.Random(1)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.randrange(512, 2048) / 256
    (path := tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    processor = SentencePieceProcessor(model_file=str(path))
    texts = [*LONG_RUN_TEXTS, *(row["text"] for row in read_sample_rows(data_dir)[:4])]
    for text, row in zip(
        texts,
        collect_sorted_by_id(encode(documents(texts), load_piece_model(str(path)), 50)),
        strict=True,
    ):
        assert processor.decode(row.ids) == text
        assert sum(processor.get_score(row.ids)) == sum(
            processor.get_score(processor.encode(text))
        )


def test_rejects_model_with_lossy_normalization(model_file, tmp_path):
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="rewrites its input"):
        load_piece_model(str(tmp_path / "lossy.model"))


@pytest.mark.parametrize("chunks", [1, 2, 5, 6])
def test_best_path_states_match_brute_force(chunks):
    rng = np.random.default_rng(chunks)
    matrices = [rng.normal(size=(3 if chunk else 1, 3)) for chunk in range(chunks)]
    paths = ((0, *states) for states in np.ndindex(*[3] * chunks))
    best_path = max(
        paths,
        key=lambda path: sum(
            matrix[path[n], path[n + 1]] for n, matrix in enumerate(matrices)
        ),
    )
    assert tuple(find_best_path_states(matrices)) == best_path


def test_round_trip_preserves_edge_case_duplicate_and_null_id_rows(model, library):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1]]
    docs_df = with_conflicting_columns(
        table(
            "doc_id long, text string, ids string",
            [(None, text, "old") for text in texts],
        )
    )
    decoded_df = decode(encode(docs_df, model), model)
    actual = sorted(decoded_df.collect(), key=lambda row: row.text)
    assert [row.text for row in actual] == sorted(text or "" for text in texts)
    assert all(
        row.ids == library.encode(row.text) and row.n_tokens == len(row.ids)
        for row in actual
    )
    assert set(decoded_df.columns) == {*docs_df.columns, "n_tokens"} and {
        row.chunk for row in actual
    } == {"chunk"}
    assert decode(encode(documents([]), model), model).collect() == []


def test_decode_handles_null_empty_control_and_invalid_ids(model, library):
    lead_byte_id = library.piece_to_id("<0xE6>")
    id_lists = [None, [], [1, *library.encode("hi"), 2], [-1, None, lead_byte_id]]
    encoded_df = table("n int, ids array<int>", enumerate(id_lists))
    assert [row.text for row in collect_sorted_by_id(decode(encoded_df, model))] == [
        "",
        "",
        "hi",
        "\ufffd" * 3,
    ]


def test_token_length_histogram_on_sample_data(spark, library, data_dir):
    lengths = np.array(
        [len(library.encode(row["text"])) for row in read_sample_rows(data_dir)]
    )
    actual = collect_sorted_by_id(queries.token_length_histogram(spark, data_dir))
    assert [(row.n_tokens, row.documents) for row in actual] == list(
        zip(*np.unique(lengths, return_counts=True))
    )
    for row in actual:
        assert (row.total_tokens, row.truncated_tokens) == (
            lengths.sum(),
            lengths.clip(max=row.n_tokens).sum(),
        )
        assert row.share_within == pytest.approx((lengths <= row.n_tokens).mean())
    ranks = [
        max(1, math.ceil(percentile * len(lengths) / 100)) for percentile in range(101)
    ]
    assert [row.n_tokens for row in actual for _ in row.quantiles] == [
        np.sort(lengths)[rank - 1] for rank in ranks
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "given", [[], [None, 0, 3, 2**40, *[7] * 100, *range(5, 200, 2)], [9]]
)
def test_quantiles_and_truncation_at_any_limit(given):
    histogram_df = token_counts.compute_length_histogram(
        table("n_tokens long, documents string", [(n, "clash") for n in given])
    )
    lengths = sorted(n or 0 for n in given)
    limits = [0, 1, 7, 8, 2048, 2**41]
    fractions = [0, 0.25, 0.5, 0.875, 1]
    retained_by_limit = {
        limit: sum(map(partial(min, limit), lengths)) for limit in limits if lengths
    }
    assert collect_sorted_rows(
        token_counts.compute_truncation_totals(histogram_df, limits)
    ) == [
        (limit, sum(n > limit for n in lengths), tokens, sum(lengths) - tokens)
        for limit, tokens in retained_by_limit.items()
    ]
    assert collect_sorted_rows(
        token_counts.compute_length_quantiles(histogram_df, fractions)
    ) == [
        (fraction, lengths[max(1, math.ceil(fraction * len(lengths))) - 1])
        for fraction in fractions
        if lengths
    ]
