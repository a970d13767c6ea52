"""The lower levels of a word-level suffix tree, partitioned by prefix into in-memory subtrees.

Partitioning follows Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction
for Very Long Strings" (2011): a hot prefix, one shared by too many suffixes, is extended until its
partition is small enough.

Maximal repeats are the internal nodes whose leaves are not all preceded by the same word (Gusfield,
"Algorithms on Strings, Trees and Sequences", 1997), so only the subtrees under such windows, called
*roots*, are built. The edge into a root is a 64-bit fingerprint of its window. Below the root, the
tree is compacted and branches on single words, so every node has its exact depth in words.

Each suffix is truncated at the next root in its text, which covers the remainder. Each word is
therefore shuffled once, whereas full suffixes would be quadratic in the text length. The trade-off
is that a repeat containing another root is reported as overlapping segments.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitwall.llm.batches import (
    PhraseHasher,
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
)
from pitwall.llm.bitmaps import Bitmap

_POSITION_FIELDS = [("doc_order", "<i8"), ("doc_digest", "<i8"), ("word", "<i4")]
# A suffix's first window and the preceding word.
HEAD_DTYPE = np.dtype(
    [*_POSITION_FIELDS, ("is_crowded", "?"), ("window", "<u8"), ("before", "<u8")]
)
# A window that occurs in multiple documents. Hot windows are not counted and have `copies` = 0.
SHARED_WINDOW_DTYPE = np.dtype([*_POSITION_FIELDS, ("is_root", "?"), ("copies", "<i4")])
# A suffix under a root. Its label, the `extra` words after its window, is stored separately.
LEAF_DTYPE = np.dtype(
    [*_POSITION_FIELDS, ("is_crowded", "?"), ("window", "<u8"), ("extra", "<i4")]
)
REPEAT_DTYPE = np.dtype([*_POSITION_FIELDS, ("length", "<i4")])


class Subtrees(NamedTuple):
    """The compacted tree for one group. Node 0 is the top-level node; the rest are internal nodes.

    Attributes:
        depths: The depth of each node, in words.
        parents: The parent of each node.
        first_documents: The minimum `doc_order` in each node's subtree.
        leaf_parents: The parent node of each leaf.
    """

    depths: np.ndarray
    parents: np.ndarray
    first_documents: np.ndarray
    leaf_parents: np.ndarray

    @classmethod
    def build(
        cls, leaves: np.ndarray, labels: np.ndarray, window_size: int
    ) -> "Subtrees":
        """Build the tree by inserting sorted leaves, branching at the LCP of adjacent leaves."""
        order, lcp = _sort_leaves_with_lcp(leaves, labels, window_size)
        depths = [0]
        parents = [0]
        first_docs = [2**63 - 1]
        sorted_leaf_parents = []
        path = [0]

        def push_node(depth: int, first_doc: int) -> None:
            path.append(len(depths))
            depths.append(depth)
            parents.append(0)
            first_docs.append(first_doc)

        for doc_order, next_lcp in zip(
            leaves["doc_order"][order].tolist(), [*lcp.tolist(), 0]
        ):
            if next_lcp > depths[path[-1]]:
                push_node(next_lcp, doc_order)
            sorted_leaf_parents.append(path[-1])
            first_docs[path[-1]] = min(first_docs[path[-1]], doc_order)
            while next_lcp < depths[path[-1]]:
                child = path.pop()
                if next_lcp > depths[path[-1]]:
                    push_node(next_lcp, first_docs[child])
                parents[child] = path[-1]
                first_docs[path[-1]] = min(first_docs[path[-1]], first_docs[child])
        leaf_parents = np.empty(len(leaves), np.int64)
        leaf_parents[order] = sorted_leaf_parents
        return cls(
            np.array(depths), np.array(parents), np.array(first_docs), leaf_parents
        )

    def earlier_repeats(self, leaves: np.ndarray) -> np.ndarray:
        """Return the depth of each leaf's lowest ancestor shared with an earlier document, or 0."""
        nodes = self.leaf_parents.copy()
        pending = np.arange(len(leaves))
        while len(pending):
            is_first_doc = (
                self.first_documents[nodes[pending]] == leaves["doc_order"][pending]
            )
            pending = pending[is_first_doc & (nodes[pending] > 0)]
            nodes[pending] = self.parents[nodes[pending]]
        return self.depths[nodes]


def prefix_lengths(window_size: int) -> list[int]:
    """Return the prefix lengths: powers of two below `window_size`, then `window_size` itself."""
    return [
        *(1 << power for power in range((window_size - 1).bit_length())),
        window_size,
    ]


def partition(
    suffixes: np.ndarray,
    hasher: PhraseHasher,
    starts: np.ndarray,
    window_size: int,
    hot_prefixes: Bitmap,
) -> np.ndarray:
    """Return each suffix's partition key: the hash of its shortest prefix that is not hot.

    If the full window is hot, its suffixes are flagged `is_crowded` in place and must be salted
    with `compute_salted_keys`.
    """
    prefix_hashes = np.zeros(len(starts), np.uint64)
    pending = np.arange(len(starts))
    for length in prefix_lengths(window_size):
        prefix_hashes[pending] = hasher(starts[pending], length)
        pending = pending[hot_prefixes.holds(prefix_hashes[pending])]
    suffixes["is_crowded"][pending] = True
    return prefix_hashes


def compute_salted_keys(suffixes: np.ndarray, n_salts: int) -> np.ndarray:
    """Spread each window's suffixes over `n_salts` keys, salting by document."""
    return mix64(suffixes["window"] + hash_document_keys(suffixes) % np.uint64(n_salts))


def hash_document_keys(positions: np.ndarray) -> np.ndarray:
    """Hash the document key of each suffix."""
    return mix64((positions["doc_order"] ^ positions["doc_digest"]).view(np.uint64))


def make_records_at_positions(
    suffixes: np.ndarray, dtype: np.dtype, **fields: np.ndarray
) -> np.ndarray:
    """Build `dtype` records from `fields`, copying the remaining fields from `suffixes`."""
    records = np.empty(len(suffixes), dtype)
    for name in dtype.names:
        records[name] = fields[name] if name in fields else suffixes[name]
    return records


def find_shared_windows(heads: np.ndarray) -> np.ndarray:
    """Return the windows in a group that occur in multiple documents, flagging the roots.

    A group sees only some occurrences of a hot window, so it is assumed to be a shared root.
    """
    heads = np.take(heads, np.argsort(heads["window"]))
    starts = find_run_starts(heads["window"])
    sizes = np.diff(starts, append=len(heads))

    def has_multiple_values(field: str) -> np.ndarray:
        return np.minimum.reduceat(heads[field], starts) < np.maximum.reduceat(
            heads[field], starts
        )

    is_hot = heads["is_crowded"][starts]
    is_root = (
        is_hot
        | has_multiple_values("before")
        | (np.minimum.reduceat(heads["word"], starts) == 0)
    )
    copies = np.where(is_hot, 0, sizes)
    records = make_records_at_positions(
        heads,
        SHARED_WINDOW_DTYPE,
        is_root=is_root.repeat(sizes),
        copies=copies.repeat(sizes),
    )
    return np.compress(
        (is_hot | has_multiple_values("doc_order")).repeat(sizes), records
    )


def find_leaf_starts(shared_windows: np.ndarray, max_subtree_words: int) -> np.ndarray:
    """Return the indices of the shared windows that start a leaf.

    `shared_windows` must cover whole documents, in text order. Leaves start at roots and at windows
    that follow a hot window. If the labels under a root would exceed `max_subtree_words` in total,
    extra roots are added at regular intervals. Every occurrence of a non-root window has the same
    offset from the same root, so the choice is consistent across documents.
    """
    is_leaf_start = shared_windows["is_root"].copy()
    is_leaf_start[1:] |= shared_windows["copies"][:-1] == 0
    roots = np.flatnonzero(is_leaf_start)
    strides = np.maximum(
        max_subtree_words // np.maximum(shared_windows["copies"][roots], 1), 1
    )
    n_segments = -(-np.diff(roots, append=len(shared_windows)) // strides)
    return roots.repeat(n_segments) + strides.repeat(n_segments) * concat_ranges(
        np.zeros_like(n_segments), n_segments
    )


def _sort_leaves_with_lcp(
    leaves: np.ndarray, labels: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort leaves by path, and each leaf's LCP with the next, in words."""
    offsets = sizes_to_offsets(leaves["extra"])
    label_bytes = to_binary_array(offsets * labels.itemsize, labels.view(np.uint8))
    paths = pa.table({"window": leaves["window"].copy(), "label": label_bytes})
    sort_keys = [(name, "ascending") for name in paths.column_names]
    order = pc.sort_indices(paths, sort_keys).to_numpy().astype(np.int64)

    siblings = np.flatnonzero(np.diff(leaves["window"][order]) == 0)
    left, right = order[siblings], order[siblings + 1]
    sizes = np.minimum(leaves["extra"][left], leaves["extra"][right])
    is_mismatch = (
        labels[concat_ranges(offsets[left], sizes)]
        != labels[concat_ranges(offsets[right], sizes)]
    )
    mismatches = np.append(np.flatnonzero(is_mismatch), len(is_mismatch))
    starts = sizes_to_offsets(sizes)[:-1]
    label_lcp = np.minimum(
        mismatches[np.searchsorted(mismatches, starts)] - starts, sizes
    )
    lcp = np.zeros(len(leaves) - 1, np.int64)
    lcp[siblings] = window_size + label_lcp
    return order, lcp
