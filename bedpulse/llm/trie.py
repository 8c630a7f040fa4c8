"""A Patricia trie of byte strings that can spill whole subtrees under memory pressure."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

# Approximate node overhead per key, excluding labels.
_BYTES_PER_KEY = 600


class Entry(NamedTuple):
    """A key, the smallest ID seen with it (`owner`) and its occurrence count (`copies`)."""

    key: bytes
    owner: tuple
    copies: int


@dataclass(slots=True)
class _Node:
    label: bytes
    children: dict[int, "_Node"] = field(default_factory=dict)
    owner: tuple | None = None
    copies: int = 0
    weight: int = 0
    spilled: bool = False


class PatriciaTrie:
    """Trie with byte-string edge labels. Each key's terminal node stores its smallest owner ID."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.keys = 0

    @property
    def weight(self) -> int:
        """Estimated upper bound on memory usage, in bytes."""
        return self._root.weight

    def insert(self, entry: Entry) -> bool:
        """Upsert `entry` and return True, or return False if its key is in a spilled subtree."""
        key, node, depth = entry.key, self._root, 0
        path = [node]
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = _Node(key[depth:])
            elif child.spilled:
                return False
            elif not key.startswith(child.label, depth):
                child = _split_node(
                    child, _common_prefix_length(child.label, memoryview(key)[depth:])
                )
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
            path.append(node)

        if node.owner is None:
            node.owner = entry.owner
            self.keys += 1
            for ancestor in path:
                ancestor.weight += len(key) + _BYTES_PER_KEY
        node.owner = min(node.owner, entry.owner)
        node.copies += entry.copies
        return True

    def entries(self) -> Iterator[Entry]:
        return _iter_entries(self._root, b"")

    def spill(self) -> list[Entry]:
        """Evict a large subtree, block further inserts into it and return its entries.

        The trie must hold more than one key. At least one key remains, and a key's occurrences are
        never split between the trie and the spilled data.
        """
        path = [self._root]
        while path[-1].weight * 2 > self.weight:
            non_empty_children = [
                child for child in path[-1].children.values() if child.weight
            ]
            if not non_empty_children:
                break
            path.append(max(non_empty_children, key=lambda child: child.weight))
        subtree = path.pop()
        entries = list(
            _iter_entries(subtree, b"".join(ancestor.label for ancestor in path))
        )
        path[-1].children[subtree.label[0]] = _Node(subtree.label[:1], spilled=True)
        for ancestor in path:
            ancestor.weight -= subtree.weight
        self.keys -= len(entries)
        return entries


def _common_prefix_length(label: bytes, suffix: memoryview) -> int:
    length = min(len(label), len(suffix))
    mismatches = np.frombuffer(label, np.uint8, length) != np.frombuffer(
        suffix, np.uint8, length
    )
    return int(mismatches.argmax()) if mismatches.any() else length


def _split_node(node: _Node, length: int) -> _Node:
    """Move the first `length` bytes of the node's label to a new parent and return the parent."""
    parent = _Node(node.label[:length], {node.label[length]: node}, weight=node.weight)
    node.label = node.label[length:]
    return parent


def _iter_entries(root: _Node, prefix: bytes) -> Iterator[Entry]:
    stack = [(root, prefix)]
    while stack:
        node, parent_key = stack.pop()
        key = parent_key + node.label
        if node.owner is not None:
            yield Entry(key, node.owner, node.copies)
        stack.extend((child, key) for child in node.children.values())
