"""Test that each stage processes the previous stage's output and that the final token IDs decode to clean text."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from ledgerloom.llm.piece_model import load_piece_model
from ledgerloom.llm.tokenization import decode
from ledgerloom.sources.scratch import materialize
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table


def test_injected_cases_are_handled_by_expected_stage(spark):
    rng = random.Random(1)
    clean_texts = [generate_prose(rng, 100) for _ in range(60)]
    # The email address and spam text are synthetic.
    injected_texts = {
        60: f"{generate_prose(rng, 99)} someone@mail.example",
        61: clean_texts[0],
        62: f"{clean_texts[1]} again",
    }
    injected_texts |= {63: "### ".join(generate_prose(rng, 100).split())} | dict(
        enumerate(EDGE_CASE_TEXTS, start=70)
    )
    rows = [
        (n, text, None, ["a", "b", None][n % 3], None)
        for n, text in [*enumerate(clean_texts), *injected_texts.items()]
    ]
    input_df = with_conflicting_columns(
        table(
            DOCUMENT_SCHEMA,
            [*rows, rows[2], (None, generate_prose(rng, 100), None, None, None)],
        )
    )
    results = [input_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")).frame)
    _, filtered_df, deduplicated_df, redacted_df, mixed_df, encoded_df = results

    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    assert [doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")] == [
        None,
        0,
        1,
        2,
        *range(2, 63),
    ]
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        *range(61),
    ]
    (changed_row,) = set(collect_sorted_rows(redacted_df, "doc_id", "text")) - set(
        collect_sorted_rows(deduplicated_df, "doc_id", "text")
    )
    assert changed_row[0] == 60 and changed_row[1].endswith(" [EMAIL]")
    assert redacted_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    counts_by_source = Counter(
        source for (source,) in collect_sorted_rows(mixed_df, "source")
    )
    assert counts_by_source == pytest.approx({"a": 10.3, "b": 20.7, None: 31}, abs=1)
    assert collect_sorted_rows(
        decode(encoded_df, load_piece_model()), "doc_id", "text"
    ) == collect_sorted_rows(mixed_df, "doc_id", "text")


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "lang", "source", "n_chars", "ids", "n_tokens"]
        and result_df.isEmpty()
    )
