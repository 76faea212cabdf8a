"""A compressed radix trie over byte strings that supports evicting whole subtrees."""

from collections.abc import Iterator
from os.path import commonprefix


class Node:
    """A trie node with an edge label, children keyed by first byte, and an optional value."""

    __slots__ = ("children", "label", "value")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: dict[int, Node] = {}
        self.value = None


class PatriciaTrie:
    """A radix trie in which only byte-identical keys share a terminal node."""

    def __init__(self) -> None:
        self._root = Node(b"")

    def terminal(self, key: bytes) -> Node:
        """Get or create the terminal node for a non-empty key. A new key's value is None."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = Node(key[depth:])
            elif not key.startswith(child.label, depth):
                split_node = Node(
                    commonprefix([child.label, key[depth : depth + len(child.label)]])
                )
                child.label = child.label[len(split_node.label) :]
                split_node.children[child.label[0]] = child
                child = split_node
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        return node

    def spill(self, keeping: bytes | None = None) -> Iterator:
        """Evict all subtrees that diverge from the prefix ``keeping`` and yield their values."""
        detached: list[Node] = []
        node, remaining = self._root, keeping
        while node and remaining != b"":
            children, node.children = node.children, {}
            next_node = children.get(remaining[0]) if remaining else None
            if next_node and remaining.startswith(next_node.label[: len(remaining)]):
                node.children[remaining[0]] = children.pop(remaining[0])
                node = next_node
                remaining = remaining[len(next_node.label) :]
            else:
                node = None
            detached.extend(children.values())
        while detached:
            node = detached.pop()
            detached.extend(node.children.values())
            if node.value is not None:
                yield node.value
