"""A word list with token ids as a minimal acyclic transducer in one memory-mapped file."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from helioguard.llm.ragged import Ragged, byte_rows

# Widths of the byte matrices in which words are looked up; longer words are never listed.
WIDTHS = (8, 16, 64)


def write_lexicon(path: str, words: list[bytes], tokens: Ragged) -> None:
    """Write sorted, distinct words and their token ids as an automaton in which equal suffixes share states.

    Each arc carries how many words sort before those behind it; their sum along a word is
    the word's rank, under which its ids are stored.
    """
    register: dict[tuple, int] = {}
    arcs_of: list[tuple] = []
    words_in: list[int] = []

    def settle(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in register:
            register[key] = len(arcs_of)
            arcs_of.append(key)
            words_in.append(node[0] + sum(words_in[target] for _, target in node[1]))
        return register[key]

    path_nodes, last = [[0, []]], b""  # each node: is it the end of a word, its arcs
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        for depth in range(len(last), shared, -1):
            child = settle(path_nodes.pop())
            path_nodes[-1][1].append((last[depth - 1], child))
        path_nodes += [[0, []] for _ in range(len(word) - shared)]
        path_nodes[-1][0] = 1
        last = word
    for depth in range(len(last), 0, -1):
        child = settle(path_nodes.pop())
        path_nodes[-1][1].append((last[depth - 1], child))
    root = settle(path_nodes.pop())

    keys, targets, before = [], [], []
    for node, (rank, arcs) in enumerate(arcs_of):
        for label, target in arcs:
            keys.append(node << 8 | label)
            targets.append(target)
            before.append(rank)
            rank += words_in[target]
    columns = [[root], keys, targets, before, [final for final, _ in arcs_of], tokens.counts, tokens.values]
    with open(path, "wb") as file:
        file.write(np.array([len(c) for c in columns], "<u4").tobytes())
        for column in columns:
            file.write(np.asarray(column, "<u4").tobytes())


class Lexicon:
    """Looks words up in a file of ``write_lexicon``; processes of a machine share its pages."""

    def __init__(self, path: str):
        data = np.memmap(path, "<u4", "r")
        columns, at = [], 7
        for size in data[:7]:
            columns.append(data[at:at + size])
            at += int(size)
        root, self._keys, self._targets, self._before, self._final, counts, ids = columns
        self._root = root[0]
        self.tokens = Ragged(ids, counts.astype(np.int64))

    def find(self, words: pa.Array) -> np.ndarray:
        """The row of ``tokens`` for each word, or -1 if it is not listed.  All words walk the automaton at once."""
        found = np.full(len(words), -1, np.int64)
        if not len(self._keys):
            return found
        for places, lengths, letters in byte_rows(words, WIDTHS):
            node, rank = np.full(len(places), self._root, np.uint32), np.zeros(len(places), np.int64)
            for i in range(letters.shape[1]):
                ended = lengths == i
                found[places[ended]] = np.where(self._final[node[ended]], rank[ended], -1)
                arcs = node << np.uint32(8) | letters[:, i]
                at = np.minimum(np.searchsorted(self._keys, arcs), len(self._keys) - 1)
                on = ~ended & (self._keys[at] == arcs)
                at, places, lengths, letters = at[on], places[on], lengths[on], letters[on]
                node, rank = self._targets[at], rank[on] + self._before[at]
            found[places] = np.where(self._final[node], rank, -1)
        return found
