"""A segment tree over text segments that stores the character and token counts of each subtree."""

from collections.abc import Sequence
from typing import NamedTuple

# (character count, token count) for one text segment.
Leaf = tuple[int, int]


class SegmentTree(NamedTuple):
    """Subtree sums in heap order: node 1 is the root, node ``n`` has children ``2n`` and ``2n + 1``, leaves come last."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Sequence[Leaf]) -> "SegmentTree":
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * capacity + list(leaves) + [(0, 0)] * (capacity - len(leaves))
        tree = cls(*map(list, zip(*nodes)))
        for sums in tree:
            for node in range(capacity - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]
        return tree

    def leaves(self) -> list[Leaf]:
        return list(zip(*self))[len(self.chars) // 2 :]

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return (index, start, end) of the leaf containing a character position, or of the nearest non-empty leaf."""
        capacity, node, start = len(self.chars) // 2, 1, 0
        position = min(max(position, 0), self.chars[1] - 1)
        while node < capacity:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - capacity, start, start + self.chars[node]

    def update(self, index: int, leaf: Leaf) -> None:
        """Replace one leaf and update the sums of its ancestors."""
        for sums, value in zip(self, leaf):
            node = len(sums) // 2 + index
            delta = value - sums[node]
            while node:
                sums[node] += delta
                node //= 2
