"""Test quality signals against reference counts, the label model against known accuracies, and verdicts against labels."""

import random
import re
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.llm import quality, queries
from ledgerloom.llm.label_model import fit_label_model
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows, table


def reference_quality_signals(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_signals_match_reference_without_python_udfs_or_shuffles():
    rng = random.Random(1)
    half_repeated = " ".join([*map(str, range(13)), *map(str, range(39))])
    texts = [
        *EDGE_CASE_TEXTS,
        half_repeated,
        half_repeated.removesuffix(" 38"),
        "a\r\na\n \n \na\r\n\xa0\n\xa0",
    ]
    texts += [
        "".join(rng.choices("ab#<é   \n\t", k=rng.randrange(400))) for _ in range(150)
    ]
    with patch.object(
        quality, "materialize", wraps=quality.materialize
    ) as materialize_spy:
        result_df = quality.assess_quality(with_conflicting_columns(documents(texts)))
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_sorted_rows(result_df, *columns) == [
        (doc_id, *reference_quality_signals(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert result_df.filter("base_failed AND kept").isEmpty()
    assert not re.search(
        "Python|Exchange", get_executed_plan(materialize_spy.call_args.args[0])
    )


def test_label_model_recovers_accuracies_from_unlabeled_votes():
    rng = random.Random(2)
    accuracies = (0.95, 0.85, 0.75, 0.6, 0.9)
    true_labels = rng.choices([1, -1], [7, 3], k=20_000)
    vote_weights = [[accuracy, 1 - accuracy, 0.5] for accuracy in accuracies]
    votes = [
        ([label * rng.choices([1, -1, 0], weights)[0] for weights in vote_weights],)
        for label in true_labels
    ]
    votes_df = table("votes array<int>", votes)
    model = fit_label_model(votes_df, col("votes"), len(accuracies))
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )
    assert votes_df.select(model.probability(lit([-1, 0, 1, 1, 0]))).first()[0] < 0.5


def test_verdicts_agree_with_held_out_labels(spark, data_dir):
    verdicts = collect_sorted_by_id(queries.quality_verdicts(spark, data_dir))
    labeled_verdicts = [
        (label["quality"], verdicts[label["doc_id"]])
        for label in read_sample_rows(data_dir, "labels")
    ]
    confusion_matrix = Counter(
        (is_good, row.kept) for is_good, row in labeled_verdicts if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )


def test_filter_keeps_clean_documents_and_tolerates_single_negative_vote():
    rng = random.Random(3)
    rows = [(n, generate_prose(rng, 60 + 9 * n)) for n in range(30)]
    rows += [
        rows[0],
        (None, generate_prose(rng, 200) + "\nRefrain" * 3),
        (-1, None),
        (-2, generate_prose(rng, 49)),
    ]
    docs_df = with_conflicting_columns(table("doc_id long, text string", rows))
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and collect_sorted_by_id(
        filtered_df
    ) == collect_sorted_by_id(docs_df.filter("(doc_id < 0) IS NOT TRUE"))
    assert quality.assess_quality(documents([])).collect() == []
