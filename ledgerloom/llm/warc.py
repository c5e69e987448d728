"""Read and write WARC 1.1 files on the executors.

Each record is a row with two binary columns. ``header`` holds every byte before the payload: the WARC fields
and, for an HTTP message, its status line and headers. ``payload`` holds the rest of the content block.
"""

import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    substring_index,
)

from ledgerloom.llm.tasks import DEFAULT_BATCH_BYTES, limit_arrow_batch_size
from ledgerloom.sources.files import Files

RECORD_SCHEMA = "header binary, payload binary"
_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 31
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_EMPTY_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def write_warc(records_df: DataFrame, folder: str, compression_level: int = 1) -> None:
    """Write records to ``.warc.gz`` files in a new folder, with one file per task and one gzip member per record.

    Each file is written to a temporary path and renamed when complete. Task retries use the same final name, so
    executor loss cannot produce duplicate or partial records. A null payload is written as empty, and empty
    input produces an empty folder.
    """
    spark = records_df.sparkSession
    files = Files(spark, folder)
    if files.exists(folder):
        raise FileExistsError(folder)
    files.make_folder(folder)
    limit_arrow_batch_size(spark)
    serialized_df = records_df.select(
        concat("header", coalesce("payload", lit(b"")), lit(_RECORD_TERMINATOR)).alias(
            "record"
        )
    )
    paths_df = serialized_df.mapInArrow(
        partial(_write_file, files.qualified(folder), compression_level), "path string"
    )
    paths_df.write.format("noop").mode("append").save()


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all ``.warc`` and ``.warc.gz`` files in a folder. A corrupt file fails the job.

    Files are streamed, so task memory depends on the largest record rather than on file size.
    """
    paths_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .select("path")
    )
    return paths_df.mapInArrow(_read_files, RECORD_SCHEMA)


def get_warc_field(name: str) -> Column:
    """Extract the named WARC field from ``header``, or return null if it is missing."""
    fields = substring_index(col("header").cast("string"), "\r\n\r\n", 1)
    return nullif(
        regexp_extract(fields, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(header, payload)`` for each record in an uncompressed stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, but found {line[:40]!r}")
        lines = [line]
        while lines[-1] not in (b"\r\n", b"\n", b""):
            lines.append(stream.readline())
        fields = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(fields)
        if not length_match or len(block := stream.read(int(length_match[1]))) < int(
            length_match[1]
        ):
            raise ValueError(
                f"A WARC record has no length or is cut short: {fields[:200]!r}"
            )
        http_header_end = _HTTP_CONTENT_TYPE_PATTERN.search(
            fields
        ) and _EMPTY_LINE_PATTERN.search(block)
        payload_start = http_header_end.end() if http_header_end else 0
        yield fields + block[:payload_start], block[payload_start:]


def _write_file(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    task_context = TaskContext.get()
    fs, path = _resolve_filesystem(
        f"{folder}/part-{task_context.partitionId():05d}.warc.gz"
    )
    temp_path = f"{path}.{task_context.taskAttemptId()}.open"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for batch in chain([first_batch], batches):
            stream.write(
                b"".join(
                    zlib.compress(record, level, _GZIP_WBITS)
                    for record in batch[0].to_pylist()
                )
            )
    fs.move(temp_path, path)
    yield pa.record_batch({"path": [path]})


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, path = _resolve_filesystem(uri)
        with io.BufferedReader(fs.open_input_stream(path), 1 << 20) as stream:
            buffer, buffered_bytes = [], 0
            for header, payload in parse_records(stream):
                buffer.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= DEFAULT_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path. Arrow supports local files, HDFS, S3, GCS and Azure."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))
