"""An adaptive radix tree: byte keys in nodes whose layout grows with their number of children."""

from __future__ import annotations


class Node:
    """One node, with the bytes that lead to it from its parent (path compression).

    ``capacity`` names the layout. Up to 4 or 16 children are found by searching ``index`` for
    their first byte, up to 48 by a table of 256 small numbers, and more stand in 256 slots.
    """

    __slots__ = ("path", "capacity", "index", "slots", "members", "found")

    def __init__(self, path: bytes) -> None:
        self.path, self.members, self.found = path, [], None
        self.capacity, self.index, self.slots = 4, bytearray(), []

    def child(self, byte: int) -> Node | None:
        if self.capacity == 256:
            return self.slots[byte]
        at = self.index[byte] - 1 if self.capacity == 48 else self.index.find(byte)
        return self.slots[at] if at >= 0 else None

    def add_child(self, node: Node) -> None:
        if len(self.slots) == self.capacity < 256:
            self._grow()
        byte = node.path[0]
        if self.capacity == 256:
            self.slots[byte] = node
            return
        self.slots.append(node)
        if self.capacity == 48:
            self.index[byte] = len(self.slots)
        else:
            self.index.append(byte)

    def _grow(self) -> None:
        if self.capacity == 4:
            self.capacity = 16
        elif self.capacity == 16:
            table = bytearray(256)
            for number, byte in enumerate(self.index, 1):
                table[byte] = number
            self.capacity, self.index = 48, table
        else:
            self.slots = [self.slots[number - 1] if number else None for number in self.index]
            self.capacity, self.index = 256, bytearray()

    def children(self) -> list[Node]:
        """Child nodes in the order of their keys."""
        if self.capacity == 256:
            return [node for node in self.slots if node is not None]
        if self.capacity == 48:
            return [self.slots[number - 1] for number in self.index if number]
        return [node for _, node in sorted(zip(self.index, self.slots), key=lambda pair: pair[0])]

    def split(self, length: int) -> None:
        """End this node after ``length`` bytes of its path and hang the rest below it."""
        rest = Node(self.path[length:])
        rest.capacity, rest.index, rest.slots, rest.members = self.capacity, self.index, self.slots, self.members
        self.path, self.members = self.path[:length], []
        self.capacity, self.index, self.slots = 4, bytearray(), []
        self.add_child(rest)


def _shared_length(path: bytes, key: bytes, at: int) -> int:
    """How many bytes of ``path`` stand in ``key`` from ``at`` on."""
    if key.startswith(path, at):
        return len(path)
    length = min(len(path), len(key) - at)
    differing = int.from_bytes(path[:length]) ^ int.from_bytes(key[at : at + length])
    return length - (differing.bit_length() + 7) // 8


def insert(root: Node, key: bytes, member: object) -> None:
    """Add ``member`` under ``key``; equal keys keep their members in the order they came."""
    node, at = root, 0
    while at < len(key):
        child = node.child(key[at])
        if child is None:
            child = Node(key[at:])
            node.add_child(child)
            node = child
            break
        shared = _shared_length(child.path, key, at)
        if shared < len(child.path):
            child.split(shared)
        node, at = child, at + shared
    node.members.append(member)


def edge_nodes(root: Node) -> tuple[list[Node], list[Node]]:
    """The nodes on the way to the smallest key and to the largest key."""
    first, last = [root], [root]
    while not first[-1].members and (below := first[-1].children()):
        first.append(below[0])
    while below := last[-1].children():
        last.append(below[-1])
    return first, last
