"""SentencePiece encoding using a max-plus parallel scan, and decoding.

Long documents are split into chunks at fixed offsets, even mid-word. Each chunk yields a transfer matrix
between its start and end states, and the matrices are combined to find the best path's state at every
boundary. Each chunk can then be encoded independently in any task. Single-chunk documents have no
boundaries to resolve and are encoded without a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    size,
    struct,
    when,
)

from ledgerloom.llm.corpus import text_of
from ledgerloom.llm.max_plus import find_best_path_states, encode_texts, transfer_matrix
from ledgerloom.llm.piece_model import SPACE_MARKER, PieceModel
from ledgerloom.llm.tasks import sizes_to_offsets, make_batch_udf, make_scalar_udf
from ledgerloom.operators.frames import alias_columns
from ledgerloom.sources.scratch import materialize

CHUNK_CHARS = 32_768


def encode(
    docs: DataFrame, model: PieceModel, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and their count ``n_tokens``, preserving all rows and other columns.

    The ids match the SentencePiece library for any ``chunk_chars``, except that ties between unigram paths with
    exactly equal scores may be broken differently. Null or empty text yields no ids, duplicate rows are each
    encoded, and existing ``ids`` and ``n_tokens`` columns are overwritten.
    """
    if chunk_chars < model.longest:
        raise ValueError(
            f"A chunk must hold the longest piece, which has {model.longest} characters"
        )
    text_with_spaces = replace(text_of(), lit(SPACE_MARKER), lit(" "))
    normalised = when(
        col("text") != "", concat(lit(model.prefix), text_with_spaces)
    ).otherwise("")
    is_long = coalesce(length("text") + len(model.prefix) > chunk_chars, lit(False))
    columns = alias_columns(
        carried=struct("*").withField("text", lit("")), text=normalised
    )
    encode_udf = make_batch_udf(partial(encode_texts, model), "array<int>")

    chunks_df = _split_into_chunks(
        docs.filter(is_long).select(*columns), model.longest, chunk_chars
    )
    encoded_chunks_df = chunks_df.join(
        _resolve_chunk_boundaries(chunks_df, model).hint("shuffle_hash"),
        ["document", "chunk"],
    ).select(
        "document",
        "chunk",
        "carried",
        encode_udf(
            expr(
                "substring(text, begin + skipped + 1, end + overhang - begin - skipped)"
            )
        ).alias("ids"),
    )
    long_df = encoded_chunks_df.groupBy("document").agg(
        *alias_columns(
            carried="min_by(carried, chunk)",
            ids="flatten(sort_array(collect_list(struct(chunk, ids))).ids)",
        )
    )
    short_df = (
        docs.filter(~is_long)
        .select(*columns)
        .select("carried", encode_udf("text").alias("ids"))
    )
    output_row = (
        col("carried")
        .withField("ids", col("ids"))
        .withField("n_tokens", size("ids").cast("long"))
    )
    return (
        short_df.unionByName(long_df.drop("document"))
        .select(output_row.alias("row"))
        .select("row.*")
        .drop("text")
    )


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into ``text`` without a shuffle, overwriting any existing ``text`` column.

    This inverts ``encode``, except that U+2581 decodes to a space because the model cannot distinguish the two.
    Null or empty ``ids`` yield an empty string, and control ids are skipped. Unknown ids and invalid UTF-8 decode
    to U+FFFD.
    """
    return encoded_df.withColumn(
        "text", make_batch_udf(partial(_decode_ids, model), "string")("ids")
    )


def _split_into_chunks(
    df: DataFrame, context_chars: int, chunk_chars: int
) -> DataFrame:
    """Materialize one row per chunk. ``text[begin:end]`` is the chunk itself, and the rest is surrounding context.

    Document ids are assigned in the same materialized stage, so they stay stable when later tasks are retried.
    """

    def split_text(text: str) -> list[tuple[str, int, int]]:
        chunks = []
        for begin in range(0, len(text), chunk_chars):
            context_start = max(0, begin - context_chars)
            end = min(len(text), begin + chunk_chars)
            chunks.append(
                (
                    text[context_start : end + context_chars],
                    begin - context_start,
                    end - context_start,
                )
            )
        return chunks

    split_udf = make_scalar_udf(
        split_text, "array<struct<text: string, begin: int, end: int>>"
    )
    indexed_df = df.select(
        "carried",
        *alias_columns(document=monotonically_increasing_id(), parts=split_udf("text")),
    )
    exploded_df = indexed_df.select(
        "document", "carried", posexplode("parts").alias("chunk", "part")
    )
    passthrough_expr = "if(chunk = 0, carried, NULL) AS carried"
    return materialize(
        exploded_df.selectExpr("document", "chunk", "part.*", passthrough_expr)
    ).frame


def _resolve_chunk_boundaries(chunks_df: DataFrame, model: PieceModel) -> DataFrame:
    """Compute how far the best path's pieces extend past each chunk's start (``skipped``) and end (``overhang``)."""

    def resolve_boundaries(transfers: list[dict]) -> list[tuple[int, int]]:
        states = find_best_path_states(
            [np.array(transfer["matrix"]) for transfer in transfers]
        )
        overhangs = [
            transfer["overhangs"][state]
            for transfer, state in zip(transfers, states[1:])
        ]
        return list(zip([0, *overhangs], overhangs))

    transfer_udf = make_scalar_udf(
        partial(transfer_matrix, model),
        "struct<matrix: array<array<double>>, overhangs: array<int>>",
    )
    boundaries_udf = make_scalar_udf(
        resolve_boundaries, "array<struct<skipped: int, overhang: int>>"
    )
    return (
        chunks_df.repartition("document", "chunk")
        .select(
            "document", "chunk", transfer_udf("text", "begin", "end").alias("transfer")
        )
        .groupBy("document")
        .agg(
            expr(
                "sort_array(collect_list(struct(chunk, transfer))).transfer AS transfers"
            )
        )
        .select(
            "document", posexplode(boundaries_udf("transfers")).alias("chunk", "cut")
        )
        .select("document", "chunk", "cut.*")
    )


def _decode_ids(model: PieceModel, ids: pa.ListArray) -> list[str]:
    flat_ids = ids.flatten().fill_null(model.unknown).to_numpy()
    valid_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(model.surfaces)), flat_ids, model.unknown
    )
    offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, model.surfaces.take(valid_ids)), b""
    )
    return [
        content.decode(errors="replace").removeprefix(model.prefix)
        for content in joined.to_pylist()
    ]
