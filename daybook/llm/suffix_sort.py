"""Deep-shallow sorting of suffixes.

The first bytes are compared eight at a time, as in a multikey quicksort whose keys are
machine words, and only among suffixes that still tie. Groups that tie to the shallow
depth share long prefixes; a blind trie orders each of them: it keeps only the places
where strings part, so a new string is compared in full with one other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHALLOW_WORDS = 3


class BlindTrie:
    """Strings of equal length by their branching positions."""

    def __init__(self, first: bytes, name: int):
        self.root = (first, [name])  # a leaf; an inner node is [position, {byte: node}]

    def add(self, text: bytes, name: int) -> None:
        node = self.root
        while type(node) is list:
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        other, names = node
        if other == text:
            names.append(name)
            return
        size = len(text)
        same = size - ((int.from_bytes(text) ^ int.from_bytes(other)).bit_length() + 7) // 8
        above, node = None, self.root
        while type(node) is list and node[0] < same:
            above, node = node, node[1][text[node[0]]]
        leaf = (text, [name])
        if type(node) is list and node[0] == same:
            node[1][text[same]] = leaf
            return
        branch = [same, {other[same]: node, text[same]: leaf}]
        if above is None:
            self.root = branch
        else:
            above[1][text[above[0]]] = branch

    def sorted_groups(self) -> Iterator[list[int]]:
        """Names of equal strings together, in the order of the strings."""
        stack = [self.root]
        while stack:
            node = stack.pop()
            if type(node) is list:
                stack.extend(node[1][byte] for byte in sorted(node[1], reverse=True))
            else:
                yield node[1]


def equal_prefixes(text: bytes, starts: np.ndarray, length: int) -> Iterator[list[int]]:
    """Sort the suffixes of ``text`` at ``starts`` by their first ``length`` bytes and yield, in that
    order, each group of starts whose ``length`` bytes are equal. Suffixes equal to no other are left out."""
    words = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text + bytes(8), np.uint8), 8)
    group = np.zeros(len(starts), np.int64)
    for k in range(min(SHALLOW_WORDS, length // 8)):
        key = np.ascontiguousarray(words[starts + 8 * k]).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((key, group))
        starts, group, key = starts[order], group[order], key[order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (key[1:] != key[:-1])])
        group = np.cumsum(new) - 1
        tied = np.bincount(group)[group] > 1
        starts, group = starts[tied], group[tied]
        if not starts.size:
            return
    edges = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(group)]]).tolist()
    places = starts.tolist()
    for a, b in zip(edges, edges[1:]):
        first = places[a]
        trie = BlindTrie(text[first:first + length], first)
        for place in places[a + 1:b]:
            trie.add(text[place:place + length], place)
        for names in trie.sorted_groups():
            if len(names) > 1:
                yield names
