"""Corpus preprocessing pipeline: quality filtering, near-deduplication, PII redaction, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages except
the last preserve the input columns. See the operator docstrings for how null text, empty text and
duplicate rows are handled. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgerloom.llm import mixing, near_duplicates, pii, quality, tokenization
from ledgerloom.llm.corpus import read_documents
from ledgerloom.llm.piece_model import load_piece_model
from ledgerloom.llm.tasks import materialize_stage
from ledgerloom.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the smallest id in each cluster."""
    return near_duplicates.drop_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    return pii.redact(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights. Copies keep their original id."""
    return mixing.mix_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token ``ids`` and token count."""
    return tokenization.encode(docs, load_piece_model())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_stage(stage(spark, docs, sf_dir)).frame
    return docs


def main() -> None:
    """Run the pipeline from the command line or with spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
