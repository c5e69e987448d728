"""Corpus table readers, plus the text normalisation and word pattern shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents of a corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the raw web pages of a corpus: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{corpus_dir}/pages.parquet")


def text_of(column: str = "text") -> Column:
    """Return a column as a string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))
