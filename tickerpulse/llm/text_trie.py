"""A compressed trie of whole texts."""

from __future__ import annotations


class TextTrie:
    """Every edge is a run of bytes of some text in the trie, and every terminal holds the least id of its text."""

    def __init__(self) -> None:
        self.root: list = [b"", 0, 0, {}, None]  # a text, start and end of the edge in it, children, terminal

    def insert(self, text: bytes, key: int) -> list[int]:
        """Adds a text and returns its terminal, a list with the least id that the text has in the end."""
        node, at = self.root, 0
        while at < len(text):
            child = node[3].get(text[at])
            if child is None:
                leaf = [text, at, len(text), {}, [key]]
                node[3][text[at]] = leaf
                return leaf[4]
            edge = child[0][child[1]:child[2]]
            run = text[at:at + len(edge)]
            if run != edge:
                run = run[:shared_length(run, edge)]
                upper = [child[0], child[1], child[1] + len(run), {edge[len(run)]: child}, None]
                child[1] += len(run)
                node[3][text[at]] = child = upper
            node, at = child, at + len(run)
        if node[4] is None:
            node[4] = [key]
        node[4][0] = min(node[4][0], key)
        return node[4]


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes two texts have in common at the start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low
