"""Streaming Viterbi segmentation, vectorized over a batch of byte strings.

Each string occupies a lane that consumes one byte per step. A lane keeps only a sliding window of
hypotheses: the partially matched pieces that can still complete, so the window is bounded by the
longest piece's byte length. Each hypothesis has a bitmask (`trails`) of the boundaries on its best
path. Once all surviving paths share a boundary, later bytes cannot change the segmentation before
it, so the piece ids up to that point are committed and their backpointer slots are reused.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np

NO_PIECE = -1
# Elementwise predicate on two id arrays: whether the second piece may follow the first. The search
# stays exact if, under this constraint, the best path to a boundary is a prefix of every best path
# through it.
Transitions = Callable[[np.ndarray, np.ndarray], np.ndarray]

_MAX_LANES = 4096
_DEAD, _ROOT = 0, 1
# The trie node is packed into the low bits of each cost, so a single min() yields both.
_NODE_BITS = 26
_NODE_MASK = (1 << _NODE_BITS) - 1
_INFINITE_COST = 1 << 61
_ALL_BITS = np.uint64(2**64 - 1)


class PieceTrie(NamedTuple):
    """A double-array trie: byte b leads from node n to `base[n] + b` if that node's parent is n."""

    base: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    piece_id: np.ndarray
    cost: np.ndarray


def build_trie(pieces: Mapping[bytes, tuple[int, int]]) -> PieceTrie:
    """Build a trie from a map of piece bytes to (id, integer cost), which must cover every byte.

    That is, each of the 256 byte values must be present as a single-byte piece.
    """
    children = defaultdict(set)
    for piece in pieces:
        for prefix_len, byte in enumerate(piece):
            children[piece[:prefix_len]].add(byte)
    n_slots = 513 + sum(
        max(next_bytes) - min(next_bytes) + 1 for next_bytes in children.values()
    )
    trie = PieceTrie(
        base=np.zeros(n_slots, np.intp),
        parent=np.full(n_slots, -1, np.int32),
        depth=np.zeros(n_slots, np.int16),
        piece_id=np.full(n_slots, NO_PIECE, np.int32),
        cost=np.full(n_slots, _INFINITE_COST, np.int64),
    )
    nodes, next_free_slot = {b"": _ROOT}, 257
    for prefix in sorted(children, key=len):
        base = trie.base[nodes[prefix]] = next_free_slot - min(children[prefix])
        next_free_slot = base + max(children[prefix]) + 1
        for byte in children[prefix]:
            nodes[prefix + bytes([byte])] = base + byte
            trie.parent[base + byte] = nodes[prefix]
    for piece, (piece_id, cost) in pieces.items():
        node = nodes[piece]
        trie.depth[node], trie.piece_id[node] = len(piece), piece_id
        trie.cost[node] = cost << _NODE_BITS | node
    return trie


def viterbi_segment(
    trie: PieceTrie,
    data: np.ndarray,
    offsets: np.ndarray,
    may_follow: Transitions | None = None,
) -> np.ndarray:
    """Segment each string in `data` at minimum cost and return the piece id ending at each byte."""
    ids = np.full(len(data), NO_PIECE, np.int32)
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    for batch_start in range(0, len(lengths), _MAX_LANES):
        batch = longest_first[batch_start : batch_start + _MAX_LANES]
        state = LaneState(trie, len(batch), may_follow)
        starts = offsets[batch]
        active_counts = np.searchsorted(
            -lengths[batch], -np.arange(lengths[batch[0]] + 1)
        ).tolist()
        for step, (n_active, n_remaining) in enumerate(
            zip(active_counts, active_counts[1:])
        ):
            for lane, end, piece_id in state.read(
                data[starts[:n_active] + step], n_remaining
            ):
                ids[starts[lane] + end - 1] = piece_id
    return ids


class LaneState:
    """Decoder state for all lanes. Window row k holds the hypotheses that started k bytes ago."""

    def __init__(
        self, trie: PieceTrie, count: int, may_follow: Transitions | None = None
    ):
        self.trie = trie
        self.may_follow = may_follow
        self.position = 0
        self.committed = np.zeros(count, np.intp)
        self.nodes = np.full((1, count), _ROOT, np.intp)
        self.costs = np.zeros((1, count), np.int64)
        self.previous_ids = np.full((1, count), NO_PIECE, np.int32)
        self.trails = np.ones((1, count), np.uint64)
        self.backpointers = np.empty((32, count), np.intp)

    def read(
        self, next_bytes: np.ndarray, going_on: int
    ) -> list[tuple[np.ndarray, ...]]:
        """Consume one byte per active lane; only the first `going_on` lanes stay active afterwards.

        Return the newly committed pieces as arrays of lane indices, end positions and piece ids.
        """
        trie, count = self.trie, len(next_bytes)
        previous_nodes = self.nodes[:, :count]
        costs = self.costs[:, :count]
        nodes = trie.base[previous_nodes] + next_bytes
        nodes *= trie.parent[nodes] == previous_nodes
        path_costs = costs + trie.cost[nodes]
        previous_ids = self.previous_ids[:, :count]
        if self.may_follow:
            matches = np.flatnonzero(path_costs < _INFINITE_COST // 2)
            allowed = self.may_follow(
                previous_ids.take(matches), trie.piece_id[nodes.take(matches)]
            )
            path_costs.put(matches[~allowed], _INFINITE_COST)
        best_costs = path_costs.min(axis=0)
        best_nodes = best_costs & _NODE_MASK
        self._remember(best_nodes)

        masks = self.trails[:, :count] << np.uint64(1)
        best_mask = masks[trie.depth[best_nodes] - 1, np.arange(count)] | np.uint64(1)
        can_extend = trie.base[nodes] > 0
        n_rows = np.flatnonzero(can_extend.any(axis=1)).max(initial=-1) + 1
        self.nodes = _prepend_row(_ROOT, nodes[:n_rows])
        self.costs = _prepend_row(0, costs[:n_rows] - (best_costs - best_nodes))
        self.previous_ids = _prepend_row(
            trie.piece_id[best_nodes], previous_ids[:n_rows]
        )
        self.trails = _prepend_row(best_mask, masks[:n_rows])

        shared_mask = best_mask & np.bitwise_and.reduce(
            np.where(can_extend[:n_rows], masks[:n_rows], _ALL_BITS)
        )
        shared_mask[going_on:] = 1
        lag = np.bitwise_count((shared_mask - np.uint64(1)) & ~shared_mask).astype(
            np.intp
        )
        return self._commit(np.where(shared_mask > 0, self.position - lag, 0))

    def _remember(self, best_nodes: np.ndarray) -> None:
        """Store backpointers in a ring buffer, which grows only if unconverged paths fill it."""
        count = len(best_nodes)
        if self.position - self.committed[:count].min() == len(self.backpointers):
            self.backpointers = np.tile(self.backpointers[:, :count], (2, 1))
        self.backpointers[self.position % len(self.backpointers), :count] = best_nodes
        self.position += 1

    def _commit(self, converged: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        lanes = np.flatnonzero(converged > self.committed[: len(converged)])
        ends = converged[lanes]
        stops = self.committed[lanes]
        self.committed[lanes] = ends
        pieces = []
        while len(lanes):
            nodes = self.backpointers[(ends - 1) & (len(self.backpointers) - 1), lanes]
            pieces.append((lanes, ends, self.trie.piece_id[nodes]))
            ends = ends - self.trie.depth[nodes]
            pending = np.flatnonzero(ends > stops)
            lanes = lanes[pending]
            ends = ends[pending]
            stops = stops[pending]
        return pieces


def _prepend_row(first_row: int | np.ndarray, rows: np.ndarray) -> np.ndarray:
    stacked = np.empty((len(rows) + 1, rows.shape[1]), rows.dtype)
    stacked[0], stacked[1:] = first_row, rows
    return stacked
