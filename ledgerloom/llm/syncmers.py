"""Document fingerprints based on closed syncmers (Edgar, "Syncmers are more sensitive than minimizers", 2021).

A k-mer (a substring of ``k`` characters) is a closed syncmer, or anchor, if its first or last s-mer has the
smallest hash. Selection is context-free, so a passage yields the same anchors in every text, and any passage
of at least ``2k - s - 1`` characters contains an anchor.

Short texts get additional, finer tiers of anchors, halving ``k`` each time until any half of the text is
guaranteed to contain an anchor. Two texts are compared on the tiers they have in common.
"""

import base64
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from xxhash import xxh32_intdigest

from ledgerloom.llm.corpus import text_of
from ledgerloom.llm.tasks import make_scalar_udf

# Each tier is a Base64-encoded array of these records, and a fingerprint is its tiers joined by dots.
# The gap between anchors never exceeds k - s characters, so it fits in one byte.
_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("gap", "u1")])
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PASSAGES_TYPE = (
    "array<struct<start: long, other_start: long, length: long, anchors: long>>"
)


@dataclass(frozen=True)
class SyncmerConfig:
    """The k-mer and s-mer lengths used to select anchors. About 2 / (k - s + 1) of all positions are anchors."""

    k: int = 32
    s: int = 8

    def __post_init__(self):
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError("k must exceed s by 1 to 255, and s must be positive")

    def anchors(self, text: str) -> np.ndarray:
        """Return the anchors in order. A non-empty text too short to have any is hashed whole as a single anchor."""
        anchors = self._closed(text)
        return (
            anchors
            if len(anchors) or not text
            else np.array([(xxh32_intdigest(text.encode()), 0)], _ANCHOR_DTYPE)
        )

    def tiers(self, text: str) -> list[np.ndarray]:
        """Return the anchor tiers, adding finer ones (down to k = 2) while half of the text could lack an anchor."""
        tiers, config = [self.anchors(text)], self
        while config.k > 2 and 1 < len(text) < 2 * (2 * config.k - config.s - 1):
            k = (config.k + 1) // 2
            config = SyncmerConfig(k, max(1, config.s * k // config.k))
            tiers.append(config._closed(text))
        return tiers

    def _closed(self, text: str) -> np.ndarray:
        if len(text) >= self.k:
            smer_hashes = hash_kmers(text, self.s)
            last_offset = self.k - self.s
            min_hashes = _reduce_sliding_windows(
                smer_hashes, last_offset + 1, np.minimum
            )
            starts = np.flatnonzero(
                min_hashes
                == np.minimum(smer_hashes[:-last_offset], smer_hashes[last_offset:])
            )
            if len(starts):
                anchors = np.empty(len(starts), _ANCHOR_DTYPE)
                hashes = smer_hashes[starts + last_offset]
                for offset in range(0, last_offset, self.s):
                    hashes = _combine_hashes(hashes, smer_hashes[starts + offset])
                anchors["hash"] = hashes
                anchors["gap"][0], anchors["gap"][1:] = (
                    starts[0],
                    starts[1:] - starts[:-1],
                )
                return anchors
        return np.empty(0, _ANCHOR_DTYPE)


def compute_fingerprints(
    docs: DataFrame, config: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, without a shuffle.

    Identical texts have identical fingerprints, and null or empty text has an empty fingerprint. Duplicate rows
    and null ids get no special handling, and other columns are ignored.
    """
    fingerprint_udf = make_scalar_udf(
        lambda text: _encode_fingerprint(config.tiers(text)), "string"
    )
    return docs.select("doc_id", fingerprint_udf(text_of()).alias("fingerprint"))


def compare_texts(
    docs: DataFrame, other_cols: Sequence[str], config: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, plus ``<col>_fingerprint`` and ``near_<col>`` for each of ``other_cols``.

    ``near_<col>`` is the ``fingerprint_similarity`` of ``text`` and that column. Nulls are treated as empty
    strings, and existing columns with these names are overwritten.
    """

    def compare(*texts: str) -> tuple[list[str], list[float]]:
        tiers_by_text = [config.tiers(text) for text in texts]
        base_keys, *other_keys = map(_keys, tiers_by_text)
        return [_encode_fingerprint(tiers) for tiers in tiers_by_text], [
            _compute_similarity(base_keys, keys) for keys in other_keys
        ]

    compare_udf = make_scalar_udf(
        compare, "struct<prints: array<string>, near: array<double>>"
    )
    result = compare_udf(text_of(), *map(text_of, other_cols))
    columns = {"fingerprint": result["prints"][0]}
    for index, name in enumerate(other_cols):
        columns |= {
            f"{name}_fingerprint": result["prints"][index + 1],
            f"near_{name}": result["near"][index],
        }
    return docs.withColumns(columns)


def fingerprint_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the multiset Jaccard similarity of the anchors in the common tiers, or 1 for two empty fingerprints."""
    similarity_udf = make_scalar_udf(
        lambda *pair: _compute_similarity(
            *(_keys(_decode_fingerprint(encoded)) for encoded in pair)
        ),
        "double",
    )
    return similarity_udf(fingerprint, other)


def find_shared_passages(fingerprint: Column | str, other: Column | str) -> Column:
    """Find shared passages from two fingerprints alone, as runs of matching anchors with the same spacing in both.

    The n-th occurrence of an anchor in one text is matched with its n-th occurrence in the other. A passage's
    ``length`` runs from the start of its first anchor to the start of its last. The finest common tier is used.
    """
    return make_scalar_udf(
        lambda *pair: _match_passages(*map(_decode_fingerprint, pair)), _PASSAGES_TYPE
    )(fingerprint, other)


def hash_kmers(text: str, width: int) -> np.ndarray:
    """Hash every substring of ``width`` characters."""
    return (
        _reduce_sliding_windows(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), width, _combine_hashes
        )
        * _HASH_MULTIPLIER
    )


def _reduce_sliding_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce every sliding window of ``width`` values in O(log width) passes by doubling the window size."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    scaled = left * _HASH_MULTIPLIER
    return (scaled ^ (scaled >> np.uint32(15))) + right


def _occurrences(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, unique keys that pack (hash, occurrence number), and the anchor index for each key."""
    indices = np.arange(len(anchors), dtype=np.uint64)
    shift = np.uint64(32)
    packed = np.sort(anchors["hash"].astype(np.uint64) << shift | indices)
    hashes = packed >> shift << shift
    return hashes | indices - hashes.searchsorted(hashes).astype(np.uint64), (
        packed - hashes
    ).astype(np.int64)


def _keys(tiers: list[np.ndarray]) -> list[np.ndarray]:
    return [_occurrences(anchors)[0] for anchors in tiers]


def _compute_similarity(
    tiers: list[np.ndarray], other_tiers: list[np.ndarray]
) -> float:
    pairs = list(zip(tiers, other_tiers))
    intersection_size = sum(
        len(np.intersect1d(keys, other_keys, assume_unique=True))
        for keys, other_keys in pairs
    )
    union_size = (
        sum(len(keys) + len(other_keys) for keys, other_keys in pairs)
        - intersection_size
    )
    return intersection_size / union_size if union_size else 1.0


def _match_passages(
    tiers: list[np.ndarray], other_tiers: list[np.ndarray]
) -> list[tuple]:
    non_empty_pairs = [pair for pair in zip(tiers, other_tiers) if all(map(len, pair))]
    if not non_empty_pairs:
        return []
    anchors, other_anchors = non_empty_pairs[-1]
    (keys, indices), (other_keys, other_indices) = _occurrences(anchors), _occurrences(
        other_anchors
    )
    _, key_positions, other_key_positions = np.intersect1d(
        keys, other_keys, assume_unique=True, return_indices=True
    )
    order = np.argsort(indices[key_positions])
    matched = indices[key_positions][order]
    other_matched = other_indices[other_key_positions][order]
    starts = np.cumsum(anchors["gap"], dtype=np.int64)[matched]
    other_starts = np.cumsum(other_anchors["gap"], dtype=np.int64)[other_matched]
    breaks = (
        np.flatnonzero((np.diff(matched) > 1) | (np.diff(starts - other_starts) != 0))
        + 1
    )
    runs = (run for run in np.split(np.arange(len(matched)), breaks) if len(run))
    return [
        (
            starts[run[0]],
            other_starts[run[0]],
            starts[run[-1]] - starts[run[0]],
            len(run),
        )
        for run in runs
    ]


def _encode_fingerprint(tiers: list[np.ndarray]) -> str:
    return ".".join(base64.b64encode(anchors.tobytes()).decode() for anchors in tiers)


def _decode_fingerprint(fingerprint: str | None) -> list[np.ndarray]:
    return [
        np.frombuffer(base64.b64decode(tier), _ANCHOR_DTYPE)
        for tier in (fingerprint or "").split(".")
    ]
