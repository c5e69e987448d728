"""Document quality scoring by weak supervision: rules vote or abstain, and votes are weighted by learned accuracy.

All document processing uses row-level Spark SQL expressions. Only the vote pattern counts are shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    expr,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
)

from ledgerloom.llm.corpus import WHITESPACE_CHARS, WORD_PATTERN, text_of
from ledgerloom.llm.label_model import fit_label_model
from ledgerloom.operators.frames import alias_columns
from ledgerloom.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5

# The most common function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it was for on are as with be by at this from have
    der die das und den dem von zu mit ist nicht ein eine auf für im sich als
    le la les de des du et un une est que qui dans pour pas par sur au en
    el los las del y por con para se no una al lo es
""".split()


class Rule(NamedTuple):
    """A labeling function, defined by SQL predicates on a text's signals that mark it as ``bad`` or ``good``."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return -1 if ``bad`` matches, else 1 if ``good`` matches, else 0 (abstain). Always 0 for a text without words."""
        return expr(
            f"CASE WHEN n_words = 0 THEN 0 WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"
        )


RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good="n_letters >= 0.9 * word_chars",
    ),
    Rule("capitals", bad="n_capitals > 0.4 * n_letters"),
    Rule(
        "stop_words",
        bad="n_stop_words < 0.02 * n_words",
        good="n_stop_words >= 0.1 * n_words",
    ),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(
        "plain_words",
        bad="n_odd_words > 0.2 * n_words",
        good="n_odd_words <= 0.05 * n_words",
    ),
    Rule(
        "sentences",
        bad="n_sentences NOT BETWEEN 0.005 * n_words AND 0.5 * n_words",
        good="n_sentences BETWEEN 0.02 * n_words AND 0.25 * n_words AND n_stop_words >= n_sentences",
    ),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.3 * n_words"),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return ``doc_id``, the quality signals, ``base_failed``, ``quality_probability`` and ``kept`` for every row.

    A text fails the base checks if it has fewer than ``MIN_WORDS`` words (including null and empty texts), or if
    over ``MAX_REPEAT_PERCENT`` percent of its words are in repeated trigrams. Any other text is kept if its quality
    probability is at least ``min_probability``. Duplicate rows and rows with null ids are scored like any other,
    and other columns are ignored.
    """
    return _score_documents(
        docs, col("doc_id"), rules, min_probability
    ).withColumnRenamed("carried", "doc_id")


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps, preserving all input columns regardless of their names."""
    return (
        _score_documents(docs, struct("*"), rules, min_probability)
        .filter("kept")
        .select("carried.*")
    )


def _score_documents(
    docs: DataFrame, carried: Column, rules: Sequence[Rule], min_probability: float
) -> DataFrame:
    """Materialize the signals so they are computed only once, then fit the label model and score each row."""
    signals = materialize(
        _compute_signals(docs.select(*alias_columns(carried=carried, text=text_of())))
    ).frame
    votes = array(*(rule.vote() for rule in rules))
    probability = fit_label_model(signals, votes, len(rules)).probability(votes)
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    is_kept = ~base_failed & (probability >= min_probability)
    return signals.select(
        "*",
        *alias_columns(
            base_failed=base_failed, quality_probability=probability, kept=is_kept
        ),
    )


def _compute_signals(texts: DataFrame) -> DataFrame:
    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    tokenized = texts.withColumns(
        {
            "words": array_remove(split("text", f"[{WHITESPACE_CHARS}]+"), ""),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": expr(
            "size(array_distinct(flatten(transform(repeats, w -> sequence(w.at, w.at + 2)))))"
        ),
        "n_lines": size("lines"),
        "n_non_letters": count_matches(rf"[^\p{{L}}\p{{M}}{WHITESPACE_CHARS}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_stop_words": size(F.filter("words", lambda word: word.isin(STOP_WORDS))),
        # Words that consist of a single punctuation mark or end in two punctuation marks.
        "n_odd_words": count_matches(r"\p{Punct}(?<![^\s\p{Punct}]\p{Punct})(?!\S)"),
        "n_sentences": count_matches(r"[.!?](?!\S)"),
    }
    columns = (count.cast("long").alias(name) for name, count in counts.items())
    signals = _with_repeated_trigrams(tokenized).select("carried", *columns)
    return signals.selectExpr(
        "* EXCEPT (n_non_letters)", "word_chars - n_non_letters AS n_letters"
    )


def _with_repeated_trigrams(parts: DataFrame) -> DataFrame:
    """Add a ``repeats`` column with the trigrams that occur more than once in ``words``, each with its position ``at``.

    Sorting integers is much cheaper than sorting strings, so each trigram is first packed into a long, with its hash
    in the high bits and its position in the low bits. Only trigrams that share a hash are sorted and compared as text.
    """

    def filter_adjacent_duplicates(array_col: str, key_template: str) -> Column:
        current_key, prev_key, next_key = (
            key_template.format(item)
            for item in ("item", f"get({array_col}, i - 1)", f"get({array_col}, i + 1)")
        )
        return expr(
            f"filter({array_col}, (item, i) -> {current_key} = {prev_key} OR {current_key} = {next_key})"
        )

    starts = "if(size(words) < 3, array(), sequence(0, size(words) - 3))"
    trigram = "words[at], words[at + 1], words[at + 2]"
    packed_hashes = (
        f"transform({starts}, at -> shiftleft(xxhash64({trigram}), 32) + at)"
    )
    positions = f"transform(suspects, item -> int(item & {2**32 - 1}))"
    candidate_trigrams = f"transform({positions}, at -> named_struct('text', concat_ws(' ', {trigram}), 'at', at))"
    return (
        parts.withColumn("hashed", sort_array(expr(packed_hashes)))
        .withColumn(
            "suspects", filter_adjacent_duplicates("hashed", "shiftright({}, 32)")
        )
        .withColumn("windows", sort_array(expr(candidate_trigrams)))
        .withColumn("repeats", filter_adjacent_duplicates("windows", "{}.text"))
    )
