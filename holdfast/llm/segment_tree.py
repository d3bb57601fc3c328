"""A segment tree over a text. Leaves are runs of whole pre-tokens, and each node stores character and token counts.

Node 1 is the root, the children of node n are 2n and 2n + 1, and the leaves are the second half of the nodes. Leaves
are encoded independently, so an edit only invalidates the token counts of the leaves around it.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# A leaf boundary depends on one character before it and two after it. Editing any of them may invalidate it.
_CONTEXT_BEFORE, _CONTEXT_AFTER = 1, 2
# The tree is rebuilt when re-encoding splits a leaf into more than this many leaves.
_MAX_MERGED_LEAVES = 4
_SUM_DTYPE = np.dtype("<u4")


class Leaf(NamedTuple):
    """Character and token counts for a run of pre-tokens."""

    chars: int
    tokens: int


class SegmentTree:
    """Incremental token counter: `edit` changes the text and marks leaves `stale`; `recount` updates their counts."""

    def __init__(self, text: str, char_sums: list[int], token_sums: list[int]):
        self._take(text, char_sums, token_sums)
        self.stale: set[int] = set()

    @classmethod
    def build(cls, text: str, leaves: Sequence[Leaf]) -> "SegmentTree":
        """Build a tree from a text and the sizes of its consecutive leaves."""
        return cls(text, *_compute_node_sums(leaves))

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        """Deserialize a tree written by `to_bytes`."""
        n_nodes = int(np.frombuffer(data, _SUM_DTYPE, 1)[0])
        sums = np.frombuffer(data, _SUM_DTYPE, 1 + 2 * n_nodes)
        return cls(data[sums.nbytes :].decode(), *sums[1:].reshape(2, n_nodes).tolist())

    def to_bytes(self) -> bytes:
        """Serialize the node count, character sums, token sums and text. The tree must have no stale leaves."""
        return (
            np.array(
                [len(self._chars), *self._chars, *self._tokens], _SUM_DTYPE
            ).tobytes()
            + self.text.encode()
        )

    @property
    def text(self) -> str:
        """The current text."""
        return "".join(self._texts)

    @property
    def n_chars(self) -> int:
        """The number of code points in the current text."""
        return self._chars[1]

    @property
    def n_tokens(self) -> int:
        """The number of tokens in the text. Only valid when no leaf is stale."""
        return self._tokens[1]

    def leaf_text(self, leaf: int) -> str:
        """Return the text of the leaf at the given zero-based index."""
        return self._texts[leaf]

    def edit(self, position: int, delete_count: int, replacement: str) -> None:
        """Replace `delete_count` code points at `position` with `replacement`, clamping the range to the text.

        Leaves that overlap the edit or its context are merged into the first of them, which is marked stale.
        """
        start = min(max(position, 0), self.n_chars)
        end = min(start + max(delete_count, 0), self.n_chars)
        first_leaf, offset = self._locate(start - _CONTEXT_AFTER)
        last_leaf, _ = self._locate(end + _CONTEXT_BEFORE - 1)
        region = "".join(self._texts[first_leaf : last_leaf + 1])
        for leaf in range(first_leaf + 1, last_leaf + 1):
            self._set(leaf, "", 0)
            self.stale.discard(leaf)
        self._set(
            first_leaf,
            region[: start - offset] + replacement + region[end - offset :],
            0,
        )
        self.stale.add(first_leaf)

    def recount(self, new_sizes: dict[int, Sequence[Leaf]]) -> None:
        """Update counts from `new_sizes`, which maps each stale leaf to the leaves produced by re-encoding its text."""
        self.stale.clear()
        if all(len(parts) <= _MAX_MERGED_LEAVES for parts in new_sizes.values()):
            for leaf, parts in new_sizes.items():
                self._set(leaf, self._texts[leaf], sum(part.tokens for part in parts))
            return
        n_leaves = len(self._texts)
        old_sizes = map(Leaf, self._chars[n_leaves:], self._tokens[n_leaves:])
        leaves = [
            part
            for leaf, size in enumerate(old_sizes)
            for part in new_sizes.get(leaf, [size])
            if part.chars
        ]
        self._take(self.text, *_compute_node_sums(leaves))

    def _take(self, text: str, char_sums: list[int], token_sums: list[int]) -> None:
        self._chars, self._tokens = char_sums, token_sums
        self._texts = [
            text[start:end]
            for start, end in pairwise(
                accumulate(char_sums[len(char_sums) // 2 :], initial=0)
            )
        ]

    def _locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing `position`, which is clamped to the text."""
        position = min(max(position, 0), self.n_chars - 1)
        node, offset = 1, 0
        while node < len(self._texts):
            node *= 2
            if position >= offset + self._chars[node]:
                offset += self._chars[node]
                node += 1
        return node - len(self._texts), offset

    def _set(self, leaf: int, text: str, n_tokens: int) -> None:
        self._texts[leaf] = text
        node = len(self._texts) + leaf
        char_delta = len(text) - self._chars[node]
        token_delta = n_tokens - self._tokens[node]
        while node:
            self._chars[node] += char_delta
            self._tokens[node] += token_delta
            node //= 2


def _compute_node_sums(leaves: Sequence[Leaf]) -> list[list[int]]:
    """Return the character and token sums of every node, padding with empty leaves to a power of two."""
    n_leaves = 1 << max(0, len(leaves) - 1).bit_length()
    padded = (
        [Leaf(0, 0)] * n_leaves + list(leaves) + [Leaf(0, 0)] * (n_leaves - len(leaves))
    )
    node_sums = list(map(list, zip(*padded, strict=True)))
    for sums in node_sums:
        for node in range(n_leaves - 1, 0, -1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
    return node_sums
