"""An adaptive radix tree over byte strings.

Nodes change their layout as they gain children: up to 4 and then 16 children
are found by searching their labels, up to 48 through a table of 256 positions,
and more by the label itself. Paths without branches are kept in one node.
"""

from __future__ import annotations

from collections.abc import Iterator

LAYOUTS = (4, 16, 48, 256)


class Node:
    """The bytes that lead here from the parent, the children, and what is stored at the key that ends here."""

    __slots__ = ("path", "layout", "labels", "children", "value")

    def __init__(self, path: bytes, value: object = None):
        self.path = path
        self.layout = LAYOUTS[0]
        self.labels = bytearray()
        self.children: list[Node | None] = []
        self.value = value

    def child(self, label: int) -> Node | None:
        """The child whose path begins with the byte, if any."""
        if self.layout <= 16:
            at = self.labels.find(label)
            return self.children[at] if at >= 0 else None
        if self.layout == 48:
            at = self.labels[label]
            return self.children[at - 1] if at else None
        return self.children[label]

    def add(self, node: Node) -> None:
        """Take a node as child under the first byte of its path, which must be free."""
        label = node.path[0]
        if self.layout < 256 and len(self.children) == self.layout:
            self._grow()
        if self.layout <= 16:
            self.labels.append(label)
            self.children.append(node)
        elif self.layout == 48:
            self.children.append(node)
            self.labels[label] = len(self.children)
        else:
            self.children[label] = node

    def replace(self, node: Node) -> None:
        """Put a node in the place of the child with the same first byte."""
        label = node.path[0]
        at = self.labels.find(label) if self.layout <= 16 else self.labels[label] - 1 if self.layout == 48 else label
        self.children[at] = node

    def _grow(self) -> None:
        """Move to the next larger layout."""
        children = list(self)
        self.layout = LAYOUTS[LAYOUTS.index(self.layout) + 1]
        if self.layout == 48:
            self.labels = bytearray(256)
            for at, node in enumerate(children, 1):
                self.labels[node.path[0]] = at
        elif self.layout == 256:
            self.labels, self.children = bytearray(), [None] * 256
            for node in children:
                self.children[node.path[0]] = node

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.children if node is not None)


def _shared(a: bytes, b: bytes) -> int:
    """The length of the common prefix."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


class RadixTree:
    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, value: object) -> None:
        """Store a value, replacing what the key held before."""
        parent, node, at = None, self.root, 0
        while True:
            rest = key[at : at + len(node.path)]
            same = _shared(node.path, rest)
            if same < len(node.path):
                # The key leaves the path halfway: a new node takes over its first part.
                upper = Node(node.path[:same])
                parent.replace(upper)
                node.path = node.path[same:]
                upper.add(node)
                node = upper
            at += same
            if at == len(key):
                node.value = value
                return
            child = node.child(key[at])
            if child is None:
                node.add(Node(key[at:], value))
                return
            parent, node = node, child

    def items(self) -> Iterator[tuple[int | None, Node]]:
        """Every node after its parent, with the parent's position in this order."""
        waiting: list[tuple[int | None, Node]] = [(None, self.root)]
        position = 0
        while waiting:
            above, node = waiting.pop()
            yield above, node
            waiting.extend((position, child) for child in node)
            position += 1
