"""Viterbi decoding of subword pieces in the max-plus semiring: within texts, across a chunk, and over many chunks.

The state at a chunk boundary is the piece that covers the last character before it. No piece extends from
a word into the spaces preceding the next word, so every path splits at that point.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.piece_model import CODE_POINT_BITS, PieceModel
from ledgerloom.llm.tasks import sizes_to_offsets

# Limits memory use: a lattice needs on the order of a hundred bytes per character.
_MAX_LATTICE_CHARS = 100_000
_FIRST_SPLIT_PATTERN = re.compile("(?<=[^ ]) ")
_LAST_SPLIT_PATTERN = re.compile(".*[^ ](?= )", re.DOTALL)


class Lattice:
    """The best path to each position of non-empty texts concatenated in ``code_points`` and delimited by ``offsets``.

    One path per position is enough: a unigram model needs only the best, and BPE allows only one. Segments not
    linked by any piece are independent and are decoded in lockstep. ``first_length`` fixes the first piece's length.
    """

    def __init__(
        self,
        model: PieceModel,
        code_points: np.ndarray,
        offsets: Sequence[int],
        first_length: int | None = None,
    ):
        self._model = model
        self._codes = code_points
        self._bounds = offsets
        start, end, piece = self._occurrences()

        positions = np.arange(len(self._codes) + 1)
        max_end = np.zeros_like(positions)
        np.maximum.at(max_end, start + 1, end)
        self._is_cut = np.maximum.accumulate(max_end) == positions
        depth = positions - np.maximum.accumulate(positions * self._is_cut)

        if first_length:
            is_allowed = (start > 0) | (end == first_length)
            start = start[is_allowed]
            end = end[is_allowed]
            piece = piece[is_allowed]
        self._score = np.full(len(positions), -np.inf)
        self._last_start = np.zeros_like(positions)
        self._last_piece = np.full_like(positions, model.unknown)
        levels = depth.astype(np.min_scalar_type(depth.max()))[start]
        level_order = np.argsort(levels, kind="stable")
        for low, high in pairwise(sizes_to_offsets(np.bincount(levels)).tolist()):
            indices = level_order[low:high]
            self._extend(
                start[indices], end[indices], piece[indices], from_cuts=low == 0
            )

    def scores_ending_with(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the best path score at each end, or ``-inf`` if the path's last piece has a different start."""
        cumulative_scores = np.cumsum(np.where(self._is_cut, self._score, 0)[1:])
        totals = self._score[ends] + np.append(0, cumulative_scores)[ends - 1]
        return np.where(self._last_start[ends] == starts, totals, -np.inf)

    def best_ids(self) -> pa.ListArray:
        """Backtrack each text's best path and return its ids, using byte fallback for out-of-vocabulary characters."""
        on_path = self._is_cut.copy()
        current = np.flatnonzero(self._is_cut)
        while len(current):
            current = self._last_start[current]
            current = current[~on_path[current]]
            on_path[current] = True
        boundaries = np.flatnonzero(on_path)
        pieces = self._last_piece[boundaries[1:]].astype(np.int32)
        id_counts = np.ones(len(boundaries) - 1, np.int64)
        unknown_indices = np.flatnonzero(pieces == self._model.unknown)
        code_points = self._codes[boundaries[unknown_indices]]
        id_counts[unknown_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(pieces, id_counts)
        unknown_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self._model.unknown] = self._model.byte_ids[unknown_bytes]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(id_counts)[np.searchsorted(boundaries, self._bounds)], ids
        )

    def _occurrences(self) -> Iterator[np.ndarray]:
        """Traverse the trie from all positions at once, and return the starts, ends and ids of the matching pieces."""
        model, matches = self._model, []
        is_interior = np.ones(len(self._codes) + 1, bool)
        is_interior[self._bounds] = False
        ends = np.arange(len(self._codes))
        nodes = np.zeros(len(self._codes), np.int64)
        for length in range(1, model.longest + 1):
            nodes = (
                model.trie_steps.get_indexer(
                    nodes << CODE_POINT_BITS | self._codes[ends]
                )
                + 1
            )
            ends = ends + 1
            pieces = model.piece_of_node[nodes]
            if length == 1:
                pieces[pieces < 0] = model.unknown
            hits = np.flatnonzero(pieces >= 0)
            matches.append((ends[hits] - length, ends[hits], pieces[hits]))
            active = np.flatnonzero((nodes > 0) & is_interior[ends])
            if not len(active):
                break
            ends, nodes = ends[active], nodes[active]
        return map(np.concatenate, zip(*matches))

    def _extend(
        self, start: np.ndarray, end: np.ndarray, piece: np.ndarray, from_cuts: bool
    ) -> None:
        """Extend the path at each piece's start wherever that improves the score at its end. Ends must be distinct."""
        new_score = self._model.weights[piece]
        if not from_cuts:
            new_score += self._score[start]
        is_better = new_score > self._score[end]
        if self._model.merges and not from_cuts:
            candidates = np.flatnonzero(is_better)
            is_better[candidates] = self._model.merges.stay_apart(
                self._last_piece[start[candidates]], piece[candidates]
            )
        improved = np.flatnonzero(is_better)
        end = end[improved]
        self._score[end], self._last_start[end], self._last_piece[end] = (
            new_score[improved],
            start[improved],
            piece[improved],
        )


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of normalised, non-null texts. Each distinct word in the batch is encoded only once."""
    content = b"".join(texts.cast(pa.binary()).to_pylist())
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    is_space = np.frombuffer(content, np.uint8) == ord(" ")
    is_split = np.zeros(len(content) + 1, bool)
    is_split[1:-1] = is_space[1:] & ~is_space[:-1]
    is_split[text_offsets] = True
    splits = np.flatnonzero(is_split)
    raw_words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(content)
    )
    words = raw_words.dictionary_encode()
    offsets = sizes_to_offsets(pc.utf8_length(words.dictionary).to_numpy())
    distinct_words = pa.ListArray.from_arrays(
        [0, len(words.dictionary)], words.dictionary.cast(pa.string())
    )
    code_points = _to_code_points(pc.binary_join(distinct_words, "")[0].as_py())
    batch_bounds = np.unique(
        [
            *offsets.searchsorted(range(0, len(code_points), _MAX_LATTICE_CHARS)),
            len(offsets) - 1,
        ]
    )
    encoded_batches = [
        Lattice(
            model,
            code_points[offsets[low] : offsets[high]],
            offsets[low : high + 1] - offsets[low],
        ).best_ids()
        for low, high in pairwise(batch_bounds)
    ]
    ids = (
        pa.chunked_array(encoded_batches, pa.list_(pa.int32()))
        .combine_chunks()
        .take(words.indices)
    )
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(splits, text_offsets)), ids.values
    )


def transfer_matrix(
    model: PieceModel, text: str, begin: int, end: int
) -> tuple[list[list[float]], list[int]]:
    """Return the best path score through the chunk ``text[begin:end]`` from each entry state to each exit state.

    Also return how far each exit state's piece extends past ``end``. The first chunk has ``begin`` 0 and one
    entry state. Words entirely inside the chunk add the same constant to every score, so they are skipped.
    """
    first_split = _FIRST_SPLIT_PATTERN.search(text, begin, end)
    last_split = _LAST_SPLIT_PATTERN.match(text, 0, end)
    if first_split:
        text = text[: first_split.start()] + text[last_split.end() :]
        end -= last_split.end() - first_split.start()
    exit_starts, exit_ends = np.array(model.pieces_over(text, end - 1)).T
    matrix = []
    for start, stop in model.pieces_over(text, begin - 1) if begin else [(0, 0)]:
        lattice = Lattice(
            model, _to_code_points(text[start:]), [0, len(text) - start], stop - start
        )
        scores = lattice.scores_ending_with(exit_starts - start, exit_ends - start)
        entry_weight = (
            model.weights[model.ids.get(text[start:stop], model.unknown)]
            if begin
            else 0
        )
        matrix.append((scores - entry_weight).tolist())
    return matrix, (exit_ends - end).tolist()


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product of the transfer matrices of two adjacent segments. The product is associative."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_path_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state at every boundary, including both ends, by tree reduction and backtracking."""
    if len(matrices) == 1:
        return [0, int(matrices[0][0].argmax())]
    pairs = list(batched(matrices, 2))
    outer_states = find_best_path_states(
        [reduce(max_plus_product, pair) for pair in pairs]
    )
    states = outer_states[:1]
    for pair, (entry_state, exit_state) in zip(pairs, pairwise(outer_states)):
        if len(pair) == 2:
            states.append(int((pair[0][entry_state] + pair[1][:, exit_state]).argmax()))
        states.append(exit_state)
    return states


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
