"""A HAT-trie for counting word id sequences in vectorized batches.

Based on Askitis and Sinha, "HAT-trie: A Cache-conscious Trie-based Data Structure for Strings"
(2007): a shallow trie whose leaves are hash containers. A container stores the suffixes of all keys
whose next id falls in its range. A full container bursts by splitting its range in two or, if all
its keys share the next id, by creating a trie node for that id. As a result, only frequent prefixes
become nodes.
"""

from collections.abc import Iterator

import numpy as np

from pitwall.llm.batches import GOLDEN_RATIO_64, find_run_starts, mix64

KeyCounts = tuple[np.ndarray, np.ndarray]


class HatTrie:
    """A counter keyed by rows of `width` 32-bit ids. `burst_keys` is the container capacity."""

    def __init__(self, width: int, burst_keys: int = 1 << 15):
        if burst_keys < 2:
            raise ValueError(
                "A container must hold at least two keys to be able to burst."
            )
        self.width, self.burst_keys = width, burst_keys
        self._lowest_ids = [0]
        self._children: list[HatTrie | _Container] = [_Container(width, burst_keys)]

    def __len__(self) -> int:
        return sum(map(len, self._children))

    @property
    def height(self) -> int:
        """The maximum number of trie nodes on a path from this node to a container."""
        return 1 + max(
            child.height if isinstance(child, HatTrie) else 0
            for child in self._children
        )

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Increment each key's count. Keys may repeat, and `counts` must be positive."""
        while len(keys):
            slots = np.searchsorted(self._lowest_ids, keys[:, 0], "right") - 1
            order = np.argsort(
                slots.astype(np.min_scalar_type(len(self._children))), kind="stable"
            )
            pending = [(keys[:0], counts[:0])]
            # Iterate in reverse because a burst shifts the indices of later children.
            for rows in reversed(np.split(order, find_run_starts(slots[order])[1:])):
                pending += self._add_to(
                    slots[rows[0]], keys.take(rows, axis=0), counts[rows]
                )
            keys, counts = map(np.concatenate, zip(*pending))

    def subtrees(self) -> Iterator[KeyCounts]:
        """Yield the full keys and their counts, one container at a time."""
        for lowest_id, child in zip(self._lowest_ids, self._children):
            if isinstance(child, _Container):
                yield child.items()
            else:
                for keys, counts in child.subtrees():
                    yield np.insert(keys, 0, lowest_id, axis=1), counts

    def _add_to(
        self, slot: int, keys: np.ndarray, counts: np.ndarray
    ) -> list[KeyCounts]:
        """Add keys to one child and return the entries to reinsert if it bursts."""
        child = self._children[slot]
        if isinstance(child, HatTrie):
            child.add(keys[:, 1:], counts)
            return []
        n_inserted = child.fill(keys, counts)
        if n_inserted == len(keys):
            return []
        existing_items = child.items()
        self._burst(slot, np.sort(existing_items[0][:, 0]))
        return [existing_items, (keys[n_inserted:], counts[n_inserted:])]

    def _burst(self, slot: int, next_ids: np.ndarray) -> None:
        left, right = (_Container(self.width, self.burst_keys) for _ in range(2))
        first_id = int(next_ids[0])
        first_id_count = np.searchsorted(next_ids, first_id, "right")
        if first_id_count == len(next_ids):
            split_ids = [first_id, first_id + 1]
            new_nodes = [HatTrie(self.width - 1, self.burst_keys)]
        else:
            split_ids = [int(next_ids[max(first_id_count, len(next_ids) // 2)])]
            new_nodes = []
        self._lowest_ids[slot + 1 : slot + 1] = split_ids
        self._children[slot : slot + 1] = [left, *new_nodes, right]


class _Container:
    """A hash table with linear probing and a maximum load factor of 0.5."""

    def __init__(self, width: int, capacity: int):
        self._width = width
        self._capacity = capacity
        self._size = 0
        # Encode keys as byte strings so each is stored and compared in a single operation.
        self._keys = np.zeros(2 * capacity, f"S{4 * width}")
        self._counts = np.zeros(2 * capacity, np.int64)

    def __len__(self) -> int:
        return self._size

    def items(self) -> KeyCounts:
        occupied = np.flatnonzero(self._counts)
        return (
            self._keys[occupied].view(np.uint32).reshape(-1, self._width),
            self._counts[occupied],
        )

    def fill(self, keys: np.ndarray, counts: np.ndarray) -> int:
        """Insert keys in order until the container nears capacity; return the number inserted."""
        offset = 0
        while (
            offset < len(keys)
            and (available := self._capacity - self._size) > self._capacity // 16
        ):
            self._insert(
                keys[offset : offset + available], counts[offset : offset + available]
            )
            offset = min(offset + available, len(keys))
        return offset

    def _insert(self, ids: np.ndarray, counts: np.ndarray) -> None:
        hashes = np.zeros(len(ids), np.uint64)
        for column in ids.T:
            hashes = hashes * GOLDEN_RATIO_64 + column
        slots = (mix64(hashes) % np.uint64(len(self._counts))).view(np.int64)
        keys = np.ascontiguousarray(ids, np.uint32).view(self._keys.dtype).ravel()
        while len(keys):
            # When distinct keys collide on an empty slot, one is stored and the rest keep probing.
            is_empty = self._counts[slots] == 0
            self._keys[slots[is_empty]] = keys[is_empty]
            is_match = self._keys[slots] == keys
            np.add.at(self._counts, slots[is_match], counts[is_match])
            keys, counts = keys[~is_match], counts[~is_match]
            slots = (slots[~is_match] + 1) % len(self._counts)
        self._size = np.count_nonzero(self._counts)
