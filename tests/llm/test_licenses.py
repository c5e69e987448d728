"""Test template automata against equivalent regexes, and the license scan against a naive name search."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm import queries
from ledgerloom.llm.license_templates import TEMPLATES, Template, optional, replaceable
from ledgerloom.llm.licenses import TokenAutomaton, scan_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

LICENSE_LABELS_BY_NAME = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
BSD_LICENSE_TEXT = """
 * Redistribution and use in source and binary forms, with or without modification, are permitted provided
 * that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
 *    following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *    following disclaimer in the documentation and/or other materials provided with the distribution.
 * 3. Neither the name of Example Widgets Ltd nor the names of its contributors may be used to endorse or promote
 *    products derived from this software without specific prior written permission.
"""


def scan_license_labels(text):
    return sorted(
        {match[0] for match in TokenAutomaton(TEMPLATES).scan(text.encode())[1]}
    )


def test_replaceable_text_may_differ_but_required_text_must_match():
    assert (
        scan_license_labels(BSD_LICENSE_TEXT)
        == scan_license_labels(
            BSD_LICENSE_TEXT.replace("Example Widgets Ltd", "Z").replace("2.", "-")
        )
        == ["bsd-3-clause"]
    )
    assert (
        scan_license_labels(BSD_LICENSE_TEXT.replace("must retain", "may retain")) == []
    )


def test_optional_text_must_be_complete_or_absent():
    assert scan_license_labels("GNU General Public License, version 3") == [
        "gpl",
        "gpl-3.0",
    ]
    assert "gpl-2.0" in scan_license_labels(
        "GNU General Public License as published by the Free Software Foundation; version 2"
    )
    assert scan_license_labels(
        "GNU General Public License as published by version 2"
    ) == ["gpl"]


@given(st.text("abcde", max_size=14))
def test_automaton_matches_equivalent_regex(letters):
    markup = f"{replaceable('lead', 3)} a {optional('b ' + optional('c'))} {replaceable('gap', 2)} d {optional('e')}"
    expected = []
    for start in range(len(letters)):
        ends = [
            end
            for end in range(len(letters))
            if re.fullmatch("a(bc?)?.{0,2}de?", letters[start : end + 1])
        ]
        if ends and all(max(ends) > end for _, end in expected):
            expected.append((start, max(ends)))
    _, matches = TokenAutomaton([Template("t", "notice", markup)]).scan(
        " ".join(letters).encode()
    )
    assert [match[2:4] for match in matches] == expected


@pytest.mark.parametrize(
    "markup", ["a <<beginOptional>> b", "a <<endOptional>>", optional("a"), ""]
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError, match="Template bad"):
        TokenAutomaton([Template("bad", "notice", markup)])


def test_finds_license_names_as_consecutive_tokens(spark, data_dir, tmp_path):
    synthetic_texts = [
        "cc cc by-by CC_BY mit\nLICENSE",
        "MİT license, ccby, émit license",
        "pad " * 300_000 + "Apache License",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *synthetic_texts,
        *(row["text"] for row in read_sample_rows(data_dir)),
    ]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    for text, row in zip(
        texts,
        collect_sorted_by_id(queries.license_scan(spark, str(tmp_path))),
        strict=True,
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        ngrams = (
            (start, " ".join(words[start : start + size]))
            for start in range(len(words))
            for size in (2, 4)
        )
        matches = sorted(
            {
                (start, LICENSE_LABELS_BY_NAME[ngram])
                for start, ngram in ngrams
                if ngram in LICENSE_LABELS_BY_NAME
            }
        )
        labels = sorted({label for _, label in matches})
        assert (row.n_words, row.n_base, row.base_labels) == (
            len(words),
            len(matches),
            ",".join(labels),
        )
        assert (row.first_word, row.last_word) == (
            (matches[0][0], matches[-1][0]) if matches else (None, None)
        )
        assert (
            set(labels) <= set(row.labels.split(","))
            and 0 <= row.score <= 1
            and bool(row.score) == bool(row.labels)
        )


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input():
    docs_df = with_conflicting_columns(
        table("doc_id long, text string", [(1, "cc by"), (1, "cc by"), (None, None)])
    )
    actual = collect_sorted_rows(
        scan_licenses(docs_df), "doc_id", "n_words", "matches.label"
    )
    assert actual == [(None, 0, []), (1, 2, ["cc-by"]), (1, 2, ["cc-by"])]
    assert scan_licenses(documents([])).collect() == []
