"""A content-addressed web archive that deduplicates payloads and preserves each record's exact header."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    md5,
    nullif,
    raise_error,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from ledgerloom.functions.literals import quoted
from ledgerloom.llm.corpus import text_of
from ledgerloom.llm.tasks import shuffle_cleanup, materialize_stage
from ledgerloom.llm.warc import get_warc_field
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.skew import join_skewed
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.sources.files import Files

MIN_REVISIT_BYTES = 1_000


class ContentStore:
    """A write-once archive stored in a directory.

    ``payloads`` are keyed and bucketed by their SHA-256 ``address``, so joining them to the narrow
    ``headers`` table never shuffles payload data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files = Files(spark, path)
        self._folder = self._files.qualified(path)

    def store_records(self, records: DataFrame) -> None:
        """Store WARC records as returned by ``read_warc``. Duplicate records are preserved."""
        address = when(length("payload") > 0, _content_address())
        self._write(
            records.select("header", address.alias("address")),
            records.select("payload"),
        )

    def store_pages(
        self,
        pages: DataFrame,
        fetched_at: datetime,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> None:
        """Store one WARC record per row of ``page_id``, ``url`` and ``html``; other columns are ignored.

        Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the largest id becomes the
        response record and the rest become revisit records. All other pages are responses. Null html becomes an
        empty payload, a null URL becomes ``about:blank``, and null ids sort first. Duplicate rows produce
        identical records.
        """
        page_payloads = pages.select(
            "page_id", "url", text_of("html").cast("binary").alias("payload")
        )
        self._write(
            _build_page_headers(page_payloads, fetched_at, min_revisit_bytes),
            page_payloads.select("payload"),
        )

    def headers(self) -> DataFrame:
        """Return each record's ``header`` and payload ``address``, which is null if it has no payload."""
        return self._spark.read.schema("header binary, address binary").parquet(
            f"{self._folder}/headers"
        )

    def payloads(self) -> DataFrame:
        """Return each distinct ``payload`` with its ``address``. Fails if the store was only partially written."""
        num_buckets = json.loads(self._files.read_text(f"{self._folder}/layout.json"))[
            "buckets"
        ]
        with self._table_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} (address binary, payload binary) USING parquet"
                f" CLUSTERED BY (address) INTO {num_buckets} BUCKETS LOCATION {quoted(f'{self._folder}/payloads')}"
            )
            return self._spark.table(table_name)

    def records(self) -> DataFrame:
        """Reconstruct every record byte for byte. A missing payload or a checksum mismatch fails the job."""
        headers = self.headers()
        corruption_error = raise_error(
            concat(lit("Missing or damaged payload "), F.hex("address"))
        )
        joined = join_skewed(
            headers.filter("address IS NOT NULL"), self.payloads(), ["address"], "left"
        )
        verified_payload = when(
            _content_address() == col("address"), col("payload")
        ).otherwise(corruption_error)
        without_payload = headers.filter("address IS NULL").select(
            "header", lit(b"").alias("payload")
        )
        return joined.select("header", verified_payload.alias("payload")).unionByName(
            without_payload
        )

    def _write(self, headers: DataFrame, payloads: DataFrame) -> None:
        """Write headers and payloads, deduplicating payloads map-side. An independent hash detects collisions."""
        collision_error = (
            "raise_error('Different payloads have the address ' || hex(address))"
        )
        distinct_payloads = (
            payloads.filter("length(payload) > 0")
            .select(
                "payload",
                *alias_columns(address=_content_address(), check="xxhash64(payload)"),
            )
            .groupBy("address")
            .agg(
                *alias_columns(
                    payload=f"if(min(check) = max(check), first(payload), {collision_error})"
                )
            )
        )
        num_buckets = get_shuffle_partitions(self._spark)
        with shuffle_cleanup(self._spark), self._table_name() as table_name:
            writer = distinct_payloads.write.bucketBy(num_buckets, "address")
            writer.saveAsTable(
                table_name,
                "parquet",
                path=f"{self._folder}/payloads",
                compression="zstd",
            )
            headers.write.parquet(f"{self._folder}/headers", compression="zstd")
        self._files.write_text(
            f"{self._folder}/layout.json", json.dumps({"buckets": num_buckets})
        )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since bucketing needs the catalog. Dropping an external table keeps its files."""
        table_name = f"content_store_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def build_page_index(records: DataFrame) -> DataFrame:
    """Index the pages in records written by ``store_pages``, with the length and SHA-1 of each full payload.

    A revisit takes both values from the response it references, and ``refers_to`` is that response's page id.
    """
    index = materialize_stage(
        records.select(
            *alias_columns(
                page_id=get_warc_field("WARC-Page-ID").cast("long"),
                url=get_warc_field("WARC-Target-URI"),
                record_type=get_warc_field("WARC-Type"),
                response=coalesce(
                    get_warc_field("WARC-Refers-To"), get_warc_field("WARC-Record-ID")
                ),
                payload_bytes="bigint(length(payload))",
                payload_digest="sha1(payload)",
            )
        )
    ).frame
    responses = index.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "response", "payload_bytes", "payload_digest", "page_id AS refers_to"
    ).distinct()
    revisits = index.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    pages = join_skewed(revisits, originals, ["response"], "left").unionByName(
        responses, allowMissingColumns=True
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _content_address() -> Column:
    return unhex(sha2("payload", 256))


def _build_page_headers(
    pages: DataFrame, fetched_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    """Build each page's WARC and HTTP headers. Revisits are resolved by digest, so payloads are not shuffled."""
    record_hash = md5(to_json(struct("page_id", "url", "address")))
    metadata_cols = alias_columns(
        record_id=regexp_replace(
            record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        ),
        uri=_escape_url(coalesce(nullif("url", lit("")), lit("about:blank"))),
        sha1="sha1(payload)",
        size="length(payload)",
    )
    metadata = materialize_stage(
        pages.withColumn("address", _content_address()).select(
            "page_id", "address", *metadata_cols
        )
    ).frame
    originals = (
        metadata.filter(f"size >= {min_revisit_bytes}")
        .groupBy("address")
        .agg(
            *alias_columns(
                original="max(struct(page_id, record_id, uri))", copies="count(*)"
            )
        )
        .filter("copies > 1")
    )
    is_revisit = expr(
        "original IS NOT NULL AND page_id IS DISTINCT FROM original.page_id"
    )
    warc_date = lit(fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": col("size"),
    }
    http_header = _format_header_section("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("uri"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return join_skewed(metadata, originals, ["address"], "left").select(
        concat(_format_header_section("WARC/1.1", warc_fields), http_header)
        .cast("binary")
        .alias("header"),
        when(~is_revisit & (col("size") > 0), col("address")).alias("address"),
    )


def _format_header_section(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header section: the start line, the non-null fields, and a terminating blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n"))


def _escape_url(url: Column) -> Column:
    """Percent-encode characters that would terminate or fold a header line."""
    for char in "\r\n\t ":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return url
