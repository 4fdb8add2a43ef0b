"""An adaptive radix tree: byte strings by their shared beginnings.

Runs of bytes without a branch are one node (path compression), and a node's
layout grows with its children: a list searched by first byte for up to 16, a
256-byte table of places for up to 48, and one place for every byte beyond.
"""

from __future__ import annotations

SMALL, MEDIUM = 16, 48


class Node:
    """The bytes `path` below the parent, what ends here, and the children by first byte.

    `sample` belongs to some key that leads through the node.
    """

    __slots__ = ("path", "end", "sample", "firsts", "children")

    def __init__(self, path: bytes, end=None, sample=None):
        self.path, self.end, self.sample = path, end, sample
        self.firsts: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def _place(self, first: int) -> int:
        if self.firsts is None:
            return first if self.children[first] else -1
        return self.firsts[first] - 1 if len(self.firsts) == 256 else self.firsts.find(first)

    def child(self, first: int) -> Node | None:
        place = self._place(first)
        return None if place < 0 else self.children[place]

    def put(self, child: Node) -> None:
        """Add a child, or replace the one that starts with the same byte."""
        first = child.path[0]
        place = self._place(first)
        if place >= 0:
            self.children[place] = child
            return
        if self.firsts is not None and len(self.children) == SMALL:
            table = bytearray(256)
            for k, byte in enumerate(self.firsts):
                table[byte] = k + 1
            self.firsts = table
        elif self.firsts is not None and len(self.children) == MEDIUM:
            full: list[Node | None] = [None] * 256
            for old in self.children:
                full[old.path[0]] = old
            self.firsts, self.children = None, full
        if self.firsts is None:
            self.children[first] = child
            return
        self.children.append(child)
        if len(self.firsts) == 256:
            self.firsts[first] = len(self.children)
        else:
            self.firsts.append(first)


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, key: bytes, end, sample=None) -> None:
    """Add `key`; `end` replaces what an equal key brought."""
    node, at = root, 0
    while at < len(key):
        below = node.child(key[at])
        if below is None:
            node.put(Node(key[at:], end, sample))
            return
        if not key.startswith(below.path, at):
            same = _shared(below.path, key[at:at + len(below.path)])
            above = Node(below.path[:same], None, below.sample)
            below.path = below.path[same:]
            above.put(below)
            node.put(above)
            below = above
        node, at = below, at + len(below.path)
    node.end = end


def nodes_to(root: Node, key: bytes) -> list[Node]:
    """The nodes from the root down to an inserted key's end."""
    found, at = [root], 0
    while at < len(key):
        found.append(found[-1].child(key[at]))
        at += len(found[-1].path)
    return found
