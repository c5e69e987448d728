"""Resample sources to target weights, in fixed-size blocks of words. Everything runs as Spark SQL.

The mix is the same size as the corpus. Blocks are allocated to sources by target, then to each source's
shards by size, so a very large source is split into many small units of work. Each shard treats its
documents as a circular sequence in seeded order and takes its quota as consecutive blocks from a seeded
offset. A quota larger than the shard wraps around, so no word is repeated until all have been sampled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from ledgerloom.functions.literals import array_literal
from ledgerloom.llm.apportionment import allocate_sainte_lague
from ledgerloom.llm.corpus import WORD_PATTERN, text_of
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.ordering import Ordering, row_number
from ledgerloom.operators.skew import SkewedKey
from ledgerloom.sources.scratch import MaterializedResult, materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` maps sources to weights, and unlisted sources get weight 0. If it is a sequence, the weights are
    assigned round-robin to the sources in code point order, null last. Each source is capped at
    ``max_repeats`` times its size, and any shortfall is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    max_repeats: int = 3
    block_words: int = 32
    shard_documents: int = 256
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            min(weights, default=-1) < 0
            or min(self.max_repeats, self.block_words, self.shard_documents) < 1
        ):
            raise ValueError(
                "A recipe needs weights that are not negative, and sizes that are positive"
            )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many words are sampled from each row, including repeats. Only ids and sizes are shuffled.

    Returns ``doc_id``, ``size``, its source's ``source_size`` and ``target``, ``taken``, and ``copies``, which is
    ``taken`` rounded to whole documents. A null source counts as a separate source, and a null or empty text has
    size 0 and is never sampled. Duplicate rows and null ids count as ordinary documents; other columns are ignored.
    """
    sizes_df = materialize(_add_sampling_columns(docs, col("doc_id"), config)).frame
    sampled_df = _select_blocks(sizes_df, sizes_df, config)
    return sampled_df.selectExpr(
        "carried AS doc_id", "size", "source_size", "target", "taken", "copies"
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row, with all its columns, repeated ``copies`` times as computed by ``plan_mix``.

    Texts are never truncated: the documents at both ends of a shard's sampled range are rounded to whole copies.
    """
    sizes_df = materialize(_add_sampling_columns(docs, col("doc_id"), config)).frame
    sampled_df = _select_blocks(
        _add_sampling_columns(docs, struct("*"), config), sizes_df, config
    )
    return sampled_df.select(
        "carried", expr("explode(array_repeat(0, copies))")
    ).select("carried.*")


def _add_sampling_columns(
    docs: DataFrame, payload: Column, config: MixConfig
) -> DataFrame:
    """Select each row's payload, word count, seeded hash, and a non-null source key that sorts null sources last."""
    return docs.select(
        *alias_columns(
            carried=payload,
            source_key="coalesce(concat('+', source), '-')",
            size=regexp_count(text_of(), lit(WORD_PATTERN)).cast("long"),
            draw=xxhash64(lit(config.seed), "doc_id", "text"),
        )
    )


def _select_blocks(
    rows_df: DataFrame, sizes_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Add ``taken`` and ``copies`` to ``rows_df``. ``sizes_df`` is a narrow, materialized copy of the same rows."""
    sources = _compute_source_quotas(sizes_df, config)
    skewed_key = SkewedKey(sizes_df, ["source_key"])

    def assign_shards(df: DataFrame) -> DataFrame:
        joined_df = skewed_key.join(df, sources.frame, table_rows=sources.rows)
        return joined_df.withColumn("shard", pmod("draw", "shards"))

    quotas_df = _compute_shard_quotas(assign_shards(sizes_df), config)
    window_spec = (
        "PARTITION BY source_key, shard ORDER BY draw, size ROWS UNBOUNDED PRECEDING"
    )
    positioned_df = assign_shards(rows_df).selectExpr(
        "*", f"sum(size) OVER ({window_spec}) - size AS position"
    )

    def words_before(offset: str) -> str:
        """Return SQL that counts the document's words among the shard's first ``offset`` words, with wraparound."""
        return f"({offset} div shard_size * size + least(size, greatest(0, {offset} % shard_size - position)))"

    return (
        positioned_df.join(quotas_df, ["source_key", "shard"])
        .withColumn(
            "taken",
            expr(
                f"if(size = 0, 0, {words_before('run_end')} - {words_before('run_start')})"
            ),
        )
        .withColumn(
            "copies", expr("if(size = 0, 0, int((2 * taken + size) div (2 * size)))")
        )
    )


def _compute_source_quotas(
    sizes_df: DataFrame, config: MixConfig
) -> MaterializedResult:
    """Return each source's size, target, number of ``blocks`` and number of ``shards``."""
    num_shards = f"ceil(count(*) / {config.shard_documents})"
    source_stats = materialize(
        sizes_df.groupBy("source_key").agg(
            *alias_columns(source_size="sum(size)", shards=num_shards)
        ),
        words="coalesce(sum(source_size), 0)",
    )
    weighted_df = materialize(_with_weights(source_stats, config.weights)).frame
    sources_df, total_words = _with_targets(
        weighted_df, source_stats.totals["words"], config.max_repeats
    )
    total_blocks = (total_words + config.block_words // 2) // config.block_words
    allocation_cols = alias_columns(
        claim="target",
        claims=f"{total_words}L",
        house=f"{total_blocks}L",
        rivals=f"{source_stats.rows}L",
    )
    allocated_df = allocate_sainte_lague(
        sources_df.select("*", *allocation_cols), "source_key"
    )
    return materialize(
        allocated_df.selectExpr(
            "source_key", "source_size", "target", "shards", "seats AS blocks"
        )
    )


def _with_weights(
    sources: MaterializedResult, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = array_literal(
            ("-" if source is None else f"+{source}" for source in weights), "string"
        )
        lookup = f"map_from_arrays({keys}, {array_literal(weights.values(), 'double')})"
        return sources.frame.selectExpr(
            "*", f"coalesce({lookup}[source_key], 0) AS weight"
        )
    ranked_df = Ordering(sources.frame, ["source_key"], sources.rows).running_sums(
        rank=row_number()
    )
    weight = f"{array_literal(weights, 'double')}[int((rank - 1) % {len(weights)})]"
    return ranked_df.selectExpr("* EXCEPT (rank)", f"{weight} AS weight")


def _with_targets(
    sources_df: DataFrame, total_words: int, max_repeats: int
) -> tuple[DataFrame, int]:
    """Split ``total_words`` by weight, redistributing the excess of capped sources. Also return the allocated total."""
    capacity = max_repeats * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= words_per_weight * col("weight")
        totals_df = sources_df.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, col("weight")))
        )
        capped_words, uncapped_weight = totals_df.first()
        if not uncapped_weight:
            total_words = capped_words or 0
            break
        next_words_per_weight = (total_words - (capped_words or 0)) / uncapped_weight
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return (
        sources_df.withColumn(
            "target", least(capacity.cast("double"), words_per_weight * col("weight"))
        ),
        total_words,
    )


def _compute_shard_quotas(sharded_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each shard's size and the start and end word offsets of its sampled range, which may wrap around."""
    totals_df = sharded_df.groupBy("source_key", "shard").agg(
        *alias_columns(
            shard_size="sum(size)",
            claim="sum(size)",
            claims="first(source_size)",
            house="first(blocks)",
            rivals="first(shards)",
        )
    )
    allocated_df = allocate_sainte_lague(
        materialize(totals_df).frame, "shard", within=["source_key"]
    )
    block_size = config.block_words
    start = f"{block_size} * pmod(xxhash64({config.seed}, source_key, shard), greatest(1, shard_size div {block_size}))"
    length = f"least({block_size} * seats, {config.max_repeats} * shard_size)"
    ranges_df = allocated_df.select(
        "source_key",
        "shard",
        "shard_size",
        *alias_columns(run_start=start, run_end=f"{start} + {length}"),
    )
    return materialize(ranges_df).frame
