"""Main text extraction from web pages using per-host wrapper induction.

Each host has one wrapper. The host's distinct layouts are aligned by structure alone, and per-slot text statistics
are aggregated over all its pages. Pages are then hash-partitioned into cohorts of bounded size, and each cohort
receives the host-level aggregates it needs. Results are therefore independent of cohorts and partitioning.
"""

import marshal
from collections import defaultdict
from dataclasses import fields

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lower, regexp_extract
from xxhash import xxh3_128_digest

from ledgerloom.llm.corpus import text_of
from ledgerloom.llm.dom import Block, Node, Page, parse_html
from ledgerloom.llm.tasks import make_batch_udf, make_scalar_udf, materialize_stage
from ledgerloom.llm.wrappers import (
    WHOLE_SLOT,
    PageLayout,
    SlotCounts,
    TextStats,
    align_layouts,
)
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.skew import SkewedKey, join_skewed

PAGES_PER_COHORT = 64
_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)
_TEXT_STATS_TYPE = (
    f"struct<{', '.join(f'{field.name}: long' for field in fields(TextStats))}>"
)
_OUTLINE_TYPE = (
    f"struct<layout: string, content: binary, tallies: array<{_TEXT_STATS_TYPE}>>"
)
_SLOT_COUNT_COLUMNS = (
    "pages",
    "instances",
    "chars",
    "linked",
    "recurring",
    "variation",
)


def extract_main_text(
    pages: DataFrame, cohort_pages: int = PAGES_PER_COHORT
) -> DataFrame:
    """Return ``page_id``, ``url``, the article's ``text`` and its ``n_chars`` for every row.

    Whitespace within a block is collapsed to one space, and blocks are joined with newlines. Null or empty html,
    or a page with only boilerplate, yields an empty string. Pages without a URL are grouped as one host, and a
    single-page host relies on that page's markup alone. Duplicate rows and null ids are kept; other columns are ignored.

    Each page is parsed twice, map-side, to avoid materializing its text. Only its compressed tree is shuffled,
    without scripts or markup. ``cohort_pages`` sets how many trees are held together and does not affect the output.
    """
    host = lower(regexp_extract(text_of("url"), _HOST_PATTERN, 1))
    pages_df = pages.select(
        *alias_columns(
            page_id="bigint(page_id)",
            url="string(url)",
            host=host,
            html=text_of("html"),
        )
    )
    hosts = pages_df.groupBy("host").agg(
        *alias_columns(cohorts=f"ceil(count(*) / {cohort_pages})")
    )
    large_hosts = materialize_stage(hosts.filter("cohorts > 1"))
    host_key = SkewedKey(pages_df, ["host"])

    def assign_cohorts(parsed_df: DataFrame) -> DataFrame:
        joined_df = host_key.join(
            parsed_df.drop("html"), large_hosts.frame, "left", large_hosts.rows
        )
        return joined_df.withColumn(
            "cohort", expr("pmod(xxhash64(page_id, url), coalesce(cohorts, 1))")
        )

    outlines = assign_cohorts(
        pages_df.withColumn(
            "outline", make_scalar_udf(_build_outline, _OUTLINE_TYPE)("html")
        )
    )
    wrappers = _build_wrapper_inputs(
        materialize_stage(
            outlines.select("host", "cohort", "page_id", "outline.*")
        ).frame
    )
    return (
        assign_cohorts(
            pages_df.withColumn(
                "tree", make_batch_udf(_serialize_trees, "binary")("html")
            )
        )
        .groupBy("host", "cohort")
        .cogroup(wrappers.groupBy("host", "cohort"))
        .applyInArrow(_extract_cohort, "page_id long, url string, text string")
        .withColumn("n_chars", length("text").cast("long"))
    )


def _build_wrapper_inputs(outlines: DataFrame) -> DataFrame:
    """Return, per cohort, one row of slots for each layout, plus the host-level counts for its slots and texts."""
    layouts = outlines.select("host", "layout").distinct().groupBy("host")
    slots = materialize_stage(
        layouts.applyInArrow(
            _align_host_layouts, "host string, layout string, slots array<long>"
        )
    )
    aligned_df = join_skewed(outlines, slots.frame, ["host", "layout"])
    counts = materialize_stage(_aggregate_host_counts(aligned_df))
    keys_df = _explode_text_stats(aligned_df).select("host", "cohort", "slot", "key")
    cohort_counts = SkewedKey(keys_df, ["host", "slot", "key"]).join(
        keys_df.distinct(), counts.frame, "inner", counts.rows
    )
    cohort_layouts = aligned_df.select("host", "cohort", "layout", "slots")
    return cohort_layouts.distinct().unionByName(
        cohort_counts, allowMissingColumns=True
    )


def _aggregate_host_counts(aligned_df: DataFrame) -> DataFrame:
    """Return totals per host and slot, plus the page count of each text that appears in a slot on multiple pages."""

    def counts_struct(slot: str, key: str = str(WHOLE_SLOT), **totals: str) -> str:
        return f"struct({slot} AS slot, {key} AS key, {', '.join(f'{totals.get(n, 0)} AS {n}' for n in _SLOT_COUNT_COLUMNS)})"

    def discount_by_pages(chars: str) -> str:
        # Cast to decimal so that the sum does not depend on row order.
        return f"CAST({chars} / pow(pages, 3) AS decimal(38, 20))"

    deduped_df = aligned_df.groupBy("host", "content").agg(
        *alias_columns(page="max(struct(page_id, slots, tallies))")
    )
    sums = {
        name: f"sum({name})"
        for name in ("instances", "chars", "linked", "usable", "own", "lifted")
    }
    structs = (
        counts_struct(
            "slot",
            "key",
            pages="pages",
            instances="instances",
            chars="chars",
            linked="linked",
        ),
        counts_struct(
            "slot",
            recurring="if(pages > 1, usable, 0)",
            variation=discount_by_pages("own"),
        ),
        counts_struct("home", variation=discount_by_pages("lifted")),
    )
    return (
        _explode_text_stats(deduped_df.select("host", "page.*"))
        .groupBy("host", "slot", "key")
        .agg(*alias_columns(pages="count(*)", home="min(slots[home])", **sums))
        .selectExpr("host", f"inline(array({', '.join(structs)}))")
        .filter(f"key = {WHOLE_SLOT} OR pages > 1")
        .groupBy("host", "slot", "key")
        .agg(*(F.sum(name).alias(name) for name in _SLOT_COUNT_COLUMNS))
        .withColumn("variation", col("variation").cast("double"))
    )


def _explode_text_stats(aligned_df: DataFrame) -> DataFrame:
    return aligned_df.selectExpr("*", "inline(tallies)").withColumn(
        "slot", expr("slots[place]")
    )


def _build_outline(html: str) -> tuple[str, bytes, list[dict]]:
    page = PageLayout(parse_html(html))
    return (
        page.layout,
        xxh3_128_digest(repr(page.usable_text_keys()).encode()),
        list(map(vars, page.tallies())),
    )


def _align_host_layouts(layouts: pa.Table) -> pa.Table:
    layout_list = layouts["layout"].to_pylist()
    slots_by_layout = align_layouts(layout_list)
    return layouts.append_column(
        "slots",
        pa.array(
            [slots_by_layout[layout] for layout in layout_list], pa.list_(pa.int64())
        ),
    )


def _serialize_trees(htmls: pa.Array) -> list[bytes]:
    compressor = zstandard.ZstdCompressor(level=1)
    trees = (
        [list(map(tuple, part)) for part in parse_html(html)]
        for html in htmls.to_pylist()
    )
    return [compressor.compress(marshal.dumps(tree, 2)) for tree in trees]


def _extract_cohort(cohort: pa.Table, wrapper: pa.Table) -> pa.Table:
    slots_by_layout = {}
    slot_counts = defaultdict(SlotCounts)
    for row in wrapper.drop_columns(["host", "cohort"]).to_pylist():
        if row["layout"]:
            slots_by_layout[row["layout"]] = [
                slot_counts[slot_id] for slot_id in row["slots"]
            ]
        elif row["key"] == WHOLE_SLOT:
            for name in _SLOT_COUNT_COLUMNS:
                setattr(slot_counts[row["slot"]], name, row[name])
        else:
            slot_counts[row["slot"]].pages_with_text[row["key"]] = row["pages"]
    decompressor = zstandard.ZstdDecompressor()
    texts = []
    for tree in cohort["tree"].to_pylist():
        nodes, blocks = marshal.loads(decompressor.decompress(tree))
        page = PageLayout(
            Page(list(map(Node._make, nodes)), list(map(Block._make, blocks)))
        )
        page.take_slots(slots_by_layout[page.layout])
        texts.append(page.main_text())
    return cohort.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )
