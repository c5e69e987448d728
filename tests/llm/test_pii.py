"""Test PII detection against naive regex searches. All addresses, numbers and tokens here are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import pii, queries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

VALID_CARD_NUMBER = "4111 1111 1111 1111"


def passes_luhn(text):
    digits = [int(char) for char in text if char.isdigit()][::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= sum(map(str.isdigit, text)) <= 15,
    ),
}


def reference_pii_spans(text):
    patterns = REFERENCE_PATTERNS.items()
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in patterns
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+- (é1",
                "a@b.c",
                "0255.",
                "256.",
                "1.2.3",
                "+1 555 010",
                VALID_CARD_NUMBER,
            ]
        ),
        max_size=14,
    )
)
def test_linear_time_recognizers_match_reference_patterns(parts):
    text = "".join(parts)
    assert [
        span[:3]
        for recognizer in pii.RECOGNIZERS[:4]
        for span in recognizer.spans(text)
    ] == reference_pii_spans(text)


def test_sample_counts_and_digests_match_reference(spark, data_dir):
    for document, row in zip(
        read_sample_rows(data_dir),
        collect_sorted_by_id(queries.personal_data(spark, data_dir)),
        strict=True,
    ):
        spans = reference_pii_spans(document["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.spans.startswith(",".join(serialized_spans))


EXPECTED_REDACTIONS = {
    f"😀 pay {VALID_CARD_NUMBER} or 4111 1111 1111 1112": "😀 pay [CARD] or 4111 1111 1111 1112",
    f"from 192.0.2.17 {VALID_CARD_NUMBER}": "from [IP] [CARD_AMONG_DIGITS]",
    "GB82 WEST 1234 5698 7654 32, not GB83WEST12345698765432": "[IBAN], not GB83WEST12345698765432",
    "call (202) 555-0142": "call [LOCAL_PHONE]",
    "part 202-555-0142 and 078-05-1120": "part 202-555-0142 and 078-05-1120",
    "SSN 078-05-1120, SSN 000-05-1120": "SSN [SSN], SSN 000-05-1120",
    "at 2001:db8::8a2e:7334 from 12:30:45": "at [IPV6] from 12:30:45",
    'token = "9f3a71c2e8b45d06a1f7c3e9"': 'token = "[SECRET]"',
    "commit 9f3a71c2e8b45d06a1f7c3e9": "commit 9f3a71c2e8b45d06a1f7c3e9",
    "root@192.0.2.1 +1 (202) 555-0142.": "[EMAIL] [PHONE].",
}


def test_redacts_by_checksum_and_context_and_preserves_other_data():
    docs_df = with_conflicting_columns(
        documents([*EXPECTED_REDACTIONS, *EDGE_CASE_TEXTS])
    )
    redacted_df = pii.redact(docs_df)
    assert [row.text for row in collect_sorted_by_id(redacted_df)] == [
        *EXPECTED_REDACTIONS.values(),
        *EDGE_CASE_TEXTS,
    ]
    assert redacted_df.columns == docs_df.columns and collect_sorted_by_id(
        redacted_df.drop("text")
    ) == collect_sorted_by_id(docs_df.drop("text"))


def test_context_words_raise_or_lower_score():
    rows = collect_sorted_by_id(
        pii.detect_pii(
            documents(
                f"{word} {VALID_CARD_NUMBER}" for word in ("Visa", "plain", "order")
            )
        )
    )
    assert [row.spans[0].score for row in rows] == pytest.approx([1.0, 0.8, 0.6])


def test_scans_long_near_matches_in_linear_time():
    texts = [
        "a" * 1_000_000 + " @",
        "1" * 500_000 + ".2.3",
        "0" * 9_000 + "1.2.3.4",
        "+1" + " " * 500_000,
    ]
    assert [
        len(row.spans) for row in collect_sorted_by_id(pii.detect_pii(documents(texts)))
    ] == [0, 0, 1, 0]


def test_handles_duplicate_rows_null_ids_and_empty_input():
    docs_df = with_conflicting_columns(
        table("doc_id long, text string", [(1, "a@b.example")] * 2 + [(None, None)])
    )
    assert collect_sorted_rows(pii.detect_pii(docs_df), "doc_id", "spans.end") == [
        (None, []),
        (1, [11]),
        (1, [11]),
    ]
    assert (
        pii.detect_pii(documents([])).collect()
        == pii.redact(documents([])).collect()
        == []
    )
