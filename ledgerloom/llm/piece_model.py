"""Array representation of a SentencePiece model for best-path (Viterbi) search.

A unigram encoding is the path of pieces with the highest total score. A BPE encoding can also be found as a
best path: it is the only path on which every adjacent pair, encoded on its own, yields the same two pieces
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). All other adjacent pairs are disallowed.
"""

import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
CODE_POINT_BITS = 21
_CACHE_SLOTS = 1 << 20
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


class PieceModel:
    """Vocabulary of a lossless SentencePiece model, with space markers replaced by plain spaces."""

    def __init__(
        self,
        ids: dict[str, int],
        scores: np.ndarray,
        byte_ids: list[int],
        unknown: int,
        is_bpe: bool,
        prefix: str,
    ):
        self.prefix = prefix
        self.unknown = unknown
        self.byte_ids = np.array(byte_ids, np.int32)
        self.longest = max(map(len, ids))
        self.merges = MergeHistories(ids, scores) if is_bpe else None
        self.ids = {
            text: piece_id
            for text, piece_id in ids.items()
            if not is_bpe or self.merges.is_reachable[piece_id]
        }
        self.weights = (
            np.full(len(scores), -1.0) if is_bpe else scores.astype(np.float64)
        )
        self.weights[unknown] = self.weights.min() - 10

        surfaces = {piece_id: text.encode() for text, piece_id in ids.items()}
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        } | {unknown: "�".encode()}
        self.surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(scores))]
        )

        # Node 0 is the trie root. Node n is reached by the n-th transition, a packed (parent node, code point) pair.
        nodes, transitions = {"": 0}, []
        for text in self.ids:
            for end in range(1, len(text) + 1):
                if text[:end] not in nodes:
                    transitions.append(
                        nodes[text[: end - 1]] << CODE_POINT_BITS | ord(text[end - 1])
                    )
                    nodes[text[:end]] = len(transitions)
        self.trie_steps = pd.Index(transitions, dtype=np.int64)
        self.piece_of_node = np.array(
            [self.ids.get(text, -1) for text in nodes], np.int32
        )

    def pieces_over(self, text: str, position: int) -> list[tuple[int, int]]:
        """Return the (start, end) offsets of every piece that could cover the character at ``position``."""
        return [
            (start, end)
            for start in range(max(0, position - self.longest + 1), position + 1)
            for end in range(position + 1, min(len(text), start + self.longest) + 1)
            if end - start == 1 or text[start:end] in self.ids
        ]


class MergeHistories:
    """BPE merge sequence of each piece: the score of every merge, and the first and last symbols before that merge."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        self._pieces = len(scores)
        shape = (self._pieces, max(map(len, ids)))
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._first = np.zeros(shape, np.int32)
        self._last = np.zeros(shape, np.int32)
        self._first[:, 0] = self._last[:, 0] = np.arange(self._pieces)
        self.is_reachable = np.zeros(self._pieces, bool)
        score_by_text = {
            text: float(scores[piece_id]) for text, piece_id in ids.items()
        }
        # A sentinel greater than every pair key keeps searchsorted results in bounds.
        merge_scores = {self._pieces**2: -np.inf}
        for text, piece_id in ids.items():
            self._record(piece_id, list(text), ids, score_by_text)
            for split in range(1, len(text)):
                if text[:split] in ids and text[split:] in ids:
                    merge_scores[
                        ids[text[:split]] * self._pieces + ids[text[split:]]
                    ] = score_by_text[text]
        self._joins, self._join_scores = map(
            np.array, zip(*sorted(merge_scores.items()))
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check, for each adjacent pair, that BPE builds both pieces without merging across their boundary."""
        pair_keys = left * self._pieces + right
        slots = (pair_keys * _HASH_MULTIPLIER >> 32) & (_CACHE_SLOTS - 1)
        cached = self._memo[slots]
        misses = np.flatnonzero(cached >> 1 != pair_keys)
        if len(misses):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            self._memo[slots[misses]] = cached[misses] = (
                unique_keys << 1 | self._replayed(unique_keys)
            )[inverse]
        return cached & 1 == 1

    @cached_property
    def _memo(self) -> np.ndarray:
        """Direct-mapped cache of ``stay_apart`` results. Each entry is a pair key followed by one result bit."""
        return np.full(_CACHE_SLOTS, -1)

    def _replayed(self, pair_keys: np.ndarray) -> np.ndarray:
        left, right = np.divmod(pair_keys, self._pieces)
        is_compatible = np.ones(len(pair_keys), bool)
        pending = np.arange(len(pair_keys))
        left_step = right_step = np.zeros(len(pair_keys), np.int64)
        while len(pending):
            boundary_key = (
                self._last[left, left_step].astype(np.int64) * self._pieces
                + self._first[right, right_step]
            )
            merge_index = self._joins.searchsorted(boundary_key)
            boundary_score = np.where(
                self._joins[merge_index] == boundary_key,
                self._join_scores[merge_index],
                -np.inf,
            )
            left_score = self._next_score[left, left_step]
            right_score = self._next_score[right, right_step]
            # Break score ties in favor of the leftmost merge.
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            advance_left = left_score >= right_score
            is_compatible[pending[crosses_boundary]] = False
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            )
            pending = pending[active]
            left = left[active]
            right = right[active]
            left_step = (left_step + advance_left)[active]
            right_step = (right_step + ~advance_left)[active]
        return is_compatible

    def _record(
        self,
        piece_id: int,
        symbols: list[str],
        ids: dict[str, int],
        score_by_text: dict[str, float],
    ) -> None:
        for step in range(len(symbols)):
            self._first[piece_id, step], self._last[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            pair_scores = [
                score_by_text.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(pair_scores, default=-np.inf)
            if best_score == -np.inf:
                break
            self._next_score[piece_id, step] = best_score
            index = pair_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        self.is_reachable[piece_id] = len(symbols) == 1


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a BPE or unigram ``.model`` file, by default ``DEFAULT_MODEL_FILE`` in the ``TOKENIZER_DIR`` directory.

    The model must be lossless: it needs byte fallback, no input normalization, and no pieces that span words.
    """
    proto = ModelProto.FromString(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)).read_bytes()
    )
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    piece_types = ModelProto.SentencePiece

    def get_piece_ids(piece_type: int) -> dict[str, int]:
        return {
            entry.piece.replace(SPACE_MARKER, " "): i
            for i, entry in enumerate(proto.pieces)
            if entry.type == piece_type
        }

    ids = get_piece_ids(piece_types.NORMAL)
    byte_pieces = get_piece_ids(piece_types.BYTE)
    checks = {
        "is neither BPE nor unigram": trainer.model_type
        not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM),
        "has no byte fallback": len(byte_pieces) != 256,
        "rewrites its input": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "has user-defined or unused pieces": get_piece_ids(piece_types.USER_DEFINED)
        or get_piece_ids(piece_types.UNUSED),
        "has pieces that span words": any(" " in text.lstrip(" ") for text in ids),
        "has pieces with unknown characters": not set("".join(ids)) <= ids.keys(),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"The model {' and '.join(errors)}")
    return PieceModel(
        ids,
        scores=np.array([entry.score for entry in proto.pieces], np.float32),
        byte_ids=[byte_pieces[f"<0x{byte:02X}>"] for byte in range(256)],
        unknown=trainer.unk_id,
        is_bpe=trainer.model_type == TrainerSpec.BPE,
        prefix=" " if normalizer.add_dummy_prefix else "",
    )
