"""Entry points that run each corpus operator with its production parameters over the full tables in a directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from ledgerloom.llm import (
    extraction,
    licenses,
    mixing,
    near_duplicates,
    pii,
    quality,
    token_counts,
    tokenization,
)
from ledgerloom.llm.content_store import ContentStore, build_page_index
from ledgerloom.llm.corpus import read_documents, read_pages, text_of
from ledgerloom.llm.piece_model import load_piece_model
from ledgerloom.llm.superminhash import SimilarityConfig
from ledgerloom.llm.warc import read_warc, write_warc
from ledgerloom.operators.frames import alias_columns
from ledgerloom.sources.scratch import new_scratch_path

BASE_KINDS = ("email", "ip", "card", "phone")
# The pages table has no fetch timestamp, but WARC records require a date.
UNKNOWN_FETCH_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions by name (base labels) and those whose notice or text it contains."""

    def build_labels_expr(matches_col: str) -> str:
        return f"array_join(sort_array(array_distinct({matches_col}.label)), ',')"

    scanned = licenses.scan_licenses(read_documents(spark, sf_dir))
    return scanned.withColumn(
        "names", expr("filter(matches, each -> each.kind = 'name')")
    ).select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_base="bigint(size(names))",
            first_word="array_min(names.first_word)",
            last_word="array_max(names.first_word)",
            base_labels=build_labels_expr("names"),
            labels=build_labels_expr("matches"),
            score="coalesce(array_max(matches.score), 0)",
        ),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and hash each document's email, IP address, card and phone number spans, and list all its PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return pii.detect_pii(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        *alias_columns(
            base_sha256=sha2(format_spans(filter_spans(*BASE_KINDS)), 256),
            spans=format_spans(col("spans")),
        ),
    )


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, and check that the decoded text matches the original."""
    model = load_piece_model()
    docs = read_documents(spark, sf_dir).select(
        "doc_id", "text", sha2(text_of(), 256).alias("text_sha256")
    )
    decoded = tokenization.decode(tokenization.encode(docs, model), model)
    checks = alias_columns(
        decoded_sha256="sha2(text, 256)", round_trip="decoded_sha256 = text_sha256"
    )
    return decoded.select("doc_id", "n_tokens", "ids", *checks)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents at 85% Jaccard similarity of three-word shingles, and mark each group's smallest id as kept."""
    return near_duplicates.find_duplicate_groups(
        read_documents(spark, sf_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with source weights cycling through 1, 2, 3."""
    return mixing.plan_mix(read_documents(spark, sf_dir))


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count documents by token length, with the percentiles and the truncated total at each length."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    histogram = token_counts.compute_length_histogram(
        tokenization.encode(docs, load_piece_model())
    )
    return histogram.withColumn(
        "quantiles",
        token_counts.quantile_fractions_at_length(
            [percentile / 100 for percentile in range(101)]
        ),
    )


def web_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to a content-addressed store, export its records as WARC files, and index those files."""
    archive_dir = new_scratch_path(spark, "archive")
    store = ContentStore(spark, f"{archive_dir}/store")
    store.store_pages(read_pages(spark, sf_dir), UNKNOWN_FETCH_TIME)
    write_warc(store.records(), f"{archive_dir}/warc")
    return build_page_index(read_warc(spark, f"{archive_dir}/warc")).drop("url")


def main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    return extraction.extract_main_text(read_pages(spark, sf_dir))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality signals, its quality probability and whether it passes the filter."""
    return quality.assess_quality(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )
