"""Deep-shallow sorting of suffixes.

Suffixes are first ordered by their leading characters with a multikey
quicksort, eight characters at a time, to a shallow depth. Those that still
tie share a long prefix; comparing them character by character would read it
again and again, so each group is ordered by a blind trie, which keeps only
the places where its members differ.
"""

from __future__ import annotations

import numpy as np

#: Characters ordered by multikey quicksort before a blind trie takes over.
SHALLOW = 32


class BlindTrie:
    """Strings of equal length in order; inner nodes know a place and the characters there."""

    def __init__(self, first: bytes, number: int) -> None:
        self.root: list = [None, first, [number]]  # a leaf: None, string, numbers

    def add(self, text: bytes, number: int) -> None:
        node = self.root
        while node[0] is not None:  # blindly down to some leaf that shares all places looked at, if any does
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node[1] == text:
            node[2].append(number)
            return
        low, high = 0, len(text)  # the first difference lies in [low, high)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if node[1][low:middle] == text[low:middle] else (low, middle)
        node, leaf = self.root, [None, text, [number]]
        while node[0] is not None and node[0] < low:
            node = node[1][text[node[0]]]
        if node[0] == low:
            node[1][text[low]] = leaf
        else:
            below = node.copy()
            node[:] = [low, {self._any(below)[low]: below, text[low]: leaf}, None]

    @staticmethod
    def _any(node: list) -> bytes:
        while node[0] is not None:
            node = next(iter(node[1].values()))
        return node[1]

    def order(self) -> list[int]:
        out, stack = [], [self.root]
        while stack:
            node = stack.pop()
            if node[0] is None:
                out += node[2]
            else:
                stack += [node[1][c] for c in sorted(node[1], reverse=True)]
        return out


def sort_suffixes(groups: np.ndarray, suffixes: np.ndarray, shallow: int = SHALLOW) -> np.ndarray:
    """Order of the rows of ``suffixes`` (bytes, a multiple of 8 wide) within ``groups``."""
    words = np.ascontiguousarray(suffixes).view(">u8")
    order = np.argsort(groups, kind="stable")
    tie = groups[order]
    for depth in range(min(shallow // 8, words.shape[1])):
        # Only rows that still tie are looked at; each split gets a class of its own.
        same = np.r_[False, tie[1:] == tie[:-1]]
        at = np.flatnonzero(same | np.r_[same[1:], False])
        rows, classes = order[at], tie[at]
        now = np.lexsort((words[rows, depth].astype(np.uint64), classes))
        order[at] = rows = rows[now]
        key = words[rows, depth]
        fresh = np.zeros(len(order), bool)
        fresh[at] = np.r_[False, key[1:] != key[:-1]]
        tie = np.cumsum(fresh | ~np.r_[False, tie[1:] == tie[:-1]])
    starts = np.flatnonzero(np.r_[True, tie[1:] != tie[:-1]]) if len(tie) else tie
    sizes = np.diff(np.r_[starts, len(tie)])
    for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
        rows = order[start : start + size].tolist()
        trie = BlindTrie(suffixes[rows[0]].tobytes(), rows[0])
        for row in rows[1:]:
            trie.add(suffixes[row].tobytes(), row)
        order[start : start + size] = trie.order()
    return order


def common_prefixes(rows: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row with the one before it, 0 for the first."""
    out = np.zeros(len(rows), np.int16)
    for at in range(1, len(rows), 65_536):
        differ = rows[at : at + 65_536] != rows[at - 1 : at + 65_535][: len(rows) - at]
        out[at : at + 65_536] = np.where(differ.any(1), differ.argmax(1), rows.shape[1])
    return out
