"""Exact token counts from a histogram of document lengths.

A corpus of T tokens has at most sqrt(2T) + 1 distinct lengths. Suffix sums over them give exact totals,
quantiles and truncation counts for any context limit, so the corpus is encoded once and never rescanned.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from ledgerloom.functions.literals import array_literal
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.ordering import Ordering, RunningSum
from ledgerloom.sources.scratch import materialize


def compute_length_histogram(encoded_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens`` in the encoded documents, or no rows for empty input.

    ``documents`` counts the documents of exactly that length, and ``longer_documents`` and ``longer_tokens`` are
    suffix sums over greater lengths. ``share_within`` is the fraction of documents no longer than ``n_tokens``.
    ``truncated_tokens`` is what remains of ``total_tokens`` after truncating every document to that length; up to
    the next length, it grows by ``longer_documents`` per extra token of context. Duplicate rows are counted, a
    null length is treated as 0, and other columns are ignored.
    """
    length_counts = materialize(
        encoded_df.groupBy(
            *alias_columns(n_tokens="bigint(coalesce(n_tokens, 0))")
        ).agg(*alias_columns(documents="count(*)")),
        total_documents="coalesce(sum(documents), 0)",
        total_tokens="coalesce(sum(documents * n_tokens), 0)",
    )
    suffix_sums_df = Ordering(
        length_counts.frame, ["-n_tokens"], length_counts.rows
    ).running_sums(
        from_here=RunningSum("documents"),
        tokens_from_here=RunningSum("documents * n_tokens"),
    )
    return suffix_sums_df.selectExpr(
        "n_tokens",
        "documents",
        "from_here - documents AS longer_documents",
        "tokens_from_here - documents * n_tokens AS longer_tokens",
        *(
            f"{total}L AS {name}"
            for name, total in sorted(length_counts.totals.items())
        ),
    ).selectExpr(
        "*",
        "(total_documents - longer_documents) / total_documents AS share_within",
        "total_tokens - longer_tokens + longer_documents * n_tokens AS truncated_tokens",
    )


def compute_length_quantiles(
    histogram: DataFrame, fractions: Sequence[float]
) -> DataFrame:
    """For each ``fraction``, return the smallest ``n_tokens`` that covers at least that fraction of the documents."""
    return histogram.select(
        explode(quantile_fractions_at_length(fractions)).alias("fraction"), "n_tokens"
    )


def quantile_fractions_at_length(fractions: Sequence[float]) -> Column:
    """Return an array column of the fractions whose quantile equals the histogram row's ``n_tokens``."""
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError("Fractions lie between 0 and 1")
    fractions_sql = array_literal(
        (Decimal(str(fraction)) for fraction in fractions), "decimal(13,12)"
    )
    rank = "greatest(1, ceil(fraction * total_documents))"
    cumulative_count = "total_documents - longer_documents"
    filter_sql = f"filter({fractions_sql}, fraction -> {rank} BETWEEN {cumulative_count} - documents + 1 AND {cumulative_count})"
    return expr(filter_sql).cast("array<double>")


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each ``context_limit``, return the number of documents truncated and the tokens kept and lost."""
    return (
        histogram.selectExpr(
            "*", f"explode({array_literal(limits, 'bigint')}) AS context_limit"
        )
        .groupBy("context_limit", "total_tokens")
        .agg(
            *alias_columns(
                cut_documents="min(if(n_tokens <= context_limit, longer_documents, total_documents))",
                their_tokens="min(if(n_tokens <= context_limit, longer_tokens, total_tokens))",
            )
        )
        .selectExpr(
            "context_limit",
            "cut_documents",
            "total_tokens - their_tokens + cut_documents * context_limit AS kept_tokens",
            "their_tokens - cut_documents * context_limit AS lost_tokens",
        )
    )
