"""Shingle sets, SuperMinHash signatures (Ertl, "SuperMinHash", 2017) and LSH banding.

Each element generates its own random permutation of the signature slots, and draws a value between j and j + 1
for the j-th slot in that order. Each slot keeps its minimum value. No element can have low values in many slots,
which reduces variance compared with independent hash functions. A set is complete once every slot is filled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

SKETCH_TYPE = "struct<n_shingles: long, digest: binary, buckets: array<long>>"
_SET_BATCH_SIZE = 256
# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB
_EMPTY_SLOT = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near duplicates if their ``shingle_words``-word shingles reach ``percent`` percent Jaccard similarity.

    The number of LSH bands, of ``band_slots`` slots each, is chosen to keep the false negative rate below ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    band_slots: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.band_slots) < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "Sizes must be positive, percent within 1 to 100 and the miss rate between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        collision_probability = (self.percent / 100) ** self.band_slots
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_probability))
            if collision_probability < 1
            else 1
        )

    def holds(self, total_size, difference_size):
        """Check whether two sets meet the Jaccard threshold, given their total size and symmetric difference size."""
        return 100 * (total_size - difference_size) >= self.percent * (
            total_size + difference_size
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. A non-empty text shorter than a shingle yields one hash."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (hashes ^ (hashes >> 29)) * np.uint64(_INCREMENT) + word_hashes[
                offset : offset + len(hashes)
            ]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def sketches(self, texts: pa.Array) -> list[tuple]:
        """Return each text's shingle count, shingle set digest and one LSH bucket per band."""
        sketches = []
        for start in range(0, len(texts), _SET_BATCH_SIZE):
            shingle_sets = [
                self.shingles(text)
                for text in texts[start : start + _SET_BATCH_SIZE].to_pylist()
            ]
            signatures = compute_signatures(
                shingle_sets, self.bands * self.band_slots
            ).reshape(len(shingle_sets), self.bands, self.band_slots)
            buckets = _mix_bits(np.arange(1, self.bands + 1, dtype=np.uint64))
            for slot in range(self.band_slots):
                buckets = _mix_bits(buckets + signatures[:, :, slot])
            sketches += zip(
                map(len, shingle_sets),
                map(xxh3_128_digest, shingle_sets),
                buckets.view(np.int64),
            )
        return sketches


def compute_signatures(shingle_sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Return one signature row per set. Each value packs its rank j in the upper 32 bits and a fraction in the lower.

    Step j is vectorized across all elements. Each element's permutation is a Fisher-Yates shuffle that stores only
    its swaps: the slot for step j is found by tracing its swap back through the earlier ones.
    """
    signatures = np.full((len(shingle_sets), num_slots), _EMPTY_SLOT)
    elements = np.concatenate(shingle_sets)
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    swaps = np.empty((0, len(elements)), np.int32)
    for rank in range(num_slots):
        random_bits = _mix_bits(elements + np.uint64(rank * _INCREMENT % 2**64))
        slot = (
            rank + ((random_bits >> 32) * np.uint64(num_slots - rank) >> 32)
        ).astype(np.int32)
        swaps = np.vstack([swaps, slot])
        for prev_rank in reversed(range(rank)):
            slot[slot == swaps[prev_rank]] = prev_rank
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * num_slots + slot,
            random_bits & 0xFFFFFFFF | np.uint64(rank << 32),
        )
        active = np.flatnonzero((signatures.max(axis=1) == _EMPTY_SLOT)[set_indices])
        if not len(active):
            break
        elements = elements[active]
        set_indices = set_indices[active]
        swaps = swaps.take(active, axis=1)
    return signatures


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MULTIPLIER)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MULTIPLIER)
    return values ^ (values >> 31)
