"""Compressed radix trie for grouping duplicate texts within a task. See Morrison, "PATRICIA" (1968)."""

from collections import Counter
from collections.abc import Iterator

import numpy as np

# Approximate Python memory overhead per distinct text and per member, excluding the text's own bytes.
_TERMINAL_BYTES = 600
_MEMBER_BYTES = 40


class Node:
    """Trie node for the prefix ``key[:depth]``. A node with members is a terminal, marking the end of a text."""

    __slots__ = ("children", "copies", "depth", "key", "members", "owner")

    def __init__(self, key: bytes, depth: int) -> None:
        self.key = key
        self.depth = depth
        self.children: dict[int, Node] = {}
        self.members: list[int] = []
        self.owner = 0
        self.copies = 0

    @property
    def text(self) -> bytes:
        return self.key[: self.depth]


class PatriciaTrie:
    """Trie of byte strings that tracks the minimum id inserted for each string."""

    def __init__(self) -> None:
        self._subtrees: dict[bytes, Node] = {}
        self._sizes: Counter[bytes] = Counter()
        self.n_bytes = 0

    def insert(self, text: bytes, min_id: int, member: int, copies: int = 1) -> None:
        """Add ``member`` to the text's terminal, counting ``copies`` occurrences whose smallest id is ``min_id``."""
        prefix = text[:1]
        if prefix not in self._subtrees:
            self._subtrees[prefix] = Node(prefix, len(prefix))
        terminal = _find_or_insert_node(self._subtrees[prefix], text)
        added_bytes = (
            _MEMBER_BYTES
            if terminal.members
            else _MEMBER_BYTES + _TERMINAL_BYTES + len(text)
        )
        terminal.owner = min(terminal.owner, min_id) if terminal.members else min_id
        terminal.members.append(member)
        terminal.copies += copies
        self._sizes[prefix] += added_bytes
        self.n_bytes += added_bytes

    def spill(self, down_to: int = 0) -> Iterator[list[Node]]:
        """Evict subtrees, largest first, until at most ``down_to`` bytes remain. Yield each subtree's terminals."""
        while self.n_bytes > down_to:
            ((prefix, _),) = self._sizes.most_common(1)
            self.n_bytes -= self._sizes.pop(prefix)
            yield list(_iter_terminals(self._subtrees.pop(prefix)))


def _find_or_insert_node(node: Node, text: bytes) -> Node:
    """Return the node for ``text``, adding or splitting an edge if it does not exist yet."""
    while node.depth < len(text):
        byte = text[node.depth]
        child = node.children.get(byte)
        if child is None:
            child = Node(text, len(text))
        elif (
            prefix_length := _first_mismatch(
                text, child.key, node.depth + 1, child.depth
            )
        ) < child.depth:
            branch = Node(text, prefix_length)
            branch.children[child.key[prefix_length]] = child
            child = branch
        node.children[byte] = child
        node = child
    return node


def _first_mismatch(text: bytes, key: bytes, start: int, stop: int) -> int:
    stop = min(stop, len(text))
    text_slice = text[start:stop]
    key_slice = key[start:stop]
    if text_slice == key_slice:
        return stop
    return start + int(
        (
            np.frombuffer(text_slice, np.uint8) != np.frombuffer(key_slice, np.uint8)
        ).argmax()
    )


def _iter_terminals(root: Node) -> Iterator[Node]:
    stack = [root]
    while stack:
        node = stack.pop()
        stack.extend(node.children.values())
        if node.members:
            yield node
