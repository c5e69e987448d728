"""Sample document and page DataFrames, plus edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import sort_rows, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGE_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "İ ÀB\x00c\xa0d 支店 😀\u2028e\x1ff",
    "x" * 70_000,
    "ab cd " * 20_000,
]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    carried row words lines size kept taken copies shard draw position spans scan matches sketch digest node
    document chunk begin end host cohort tree payload address header n_words Component_Id dotted.name
""".split()


def documents(texts: Iterable[str | None]) -> DataFrame:
    return table(
        DOCUMENT_SCHEMA,
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_sql(data_dir: str, table_name: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return sort_rows(connection.sql(sql).fetchall())


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random words mixed with English stop words."""
    words = []
    for position in range(1, num_words + 1):
        random_word = "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(4, 8)))
        words.append(
            f"{random_word}."
            if position % 12 == 0
            else rng.choice([random_word, random_word, "the", "of"])
        )
    return " ".join(words)
