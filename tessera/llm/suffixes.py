"""Deep-shallow sorting of suffixes.

A multikey quicksort, whose characters are eight bytes wide, orders suffixes to a shallow depth.
Groups that agree so far have long common prefixes; each is ordered by a blind trie, which looks
at the branching characters only and compares a new suffix with a single one in the trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHALLOW = 2  # characters of eight bytes


class BlindTrie:
    """A compacted trie over integers of ``width`` bytes that stores no edge labels."""

    def __init__(self, suffixes: list[int], width: int):
        self.suffixes, self.width = suffixes, width
        self.root: int | tuple[int, dict] = 0
        for i in range(1, len(suffixes)):
            self.insert(i)

    def byte(self, i: int, depth: int) -> int:
        return (self.suffixes[i] >> 8 * (self.width - 1 - depth)) & 255

    def insert(self, new: int) -> None:
        node = self.root
        while isinstance(node, tuple):  # blindly: where no branch fits, any leads to a suffix as close
            depth, branches = node
            node = branches.get(self.byte(new, depth)) if self.byte(new, depth) in branches else next(iter(branches.values()))
        differing = (self.suffixes[new] ^ self.suffixes[node]).bit_length()
        common = self.width - (differing + 7) // 8
        above, key, node = None, None, self.root
        while isinstance(node, tuple) and node[0] < common:
            above, key = node, self.byte(new, node[0])
            node = above[1].get(key)
        if node is None:
            above[1][key] = new
        elif isinstance(node, tuple) and node[0] == common and common < self.width:
            node[1][self.byte(new, common)] = new
        elif common == self.width:  # an equal suffix: branches past the last byte keep both
            self.replace(above, key, (common, {-1: node, new: new}) if not isinstance(node, tuple) else (common, node[1] | {new: new}))
        else:
            old = node
            while isinstance(old, tuple):
                old = next(iter(old[1].values()))
            self.replace(above, key, (common, {self.byte(old, common): node, self.byte(new, common): new}))

    def replace(self, above: tuple | None, key: int | None, node: tuple) -> None:
        if above is None:
            self.root = node
        else:
            above[1][key] = node

    def __iter__(self) -> Iterator[int]:
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            if isinstance(node, tuple):
                waiting.extend(node[1][key] for key in sorted(node[1], reverse=True))
            else:
                yield node


def sort_suffixes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of a byte matrix, and each row's common prefix with the one before it.

    Equal rows keep no particular order.
    """
    count, width = rows.shape
    padded = np.zeros((count, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = rows
    characters = padded.view(">u8").astype(np.uint64)
    order, group = np.arange(count), np.zeros(count, np.int64)
    for level in range(min(SHALLOW, characters.shape[1])):
        keys = characters[order, level]
        order = order[np.lexsort((keys, group))]
        keys, before = characters[order, level], group
        changed = np.ones(count, bool)
        changed[1:] = (keys[1:] != keys[:-1]) | (before[1:] != before[:-1])  # groups stay in place
        group = np.cumsum(changed) - 1

    starts = np.flatnonzero(np.diff(group, prepend=-1))
    sizes = np.diff(np.append(starts, count))
    for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        places = order[start:start + size]
        raw = rows[places].tobytes()
        suffixes = [int.from_bytes(raw[k:k + width], "big") for k in range(0, len(raw), width)]
        if size == 2:
            if suffixes[0] > suffixes[1]:
                order[start:start + 2] = places[::-1].copy()
            continue
        distinct = {suffix: k for k, suffix in enumerate(suffixes)}
        if len(distinct) == 1:
            continue
        ranks = {suffix: rank for rank, suffix in enumerate(
            map(list(distinct).__getitem__, BlindTrie(list(distinct), width)))}
        order[start:start + size] = places[np.argsort([ranks[suffix] for suffix in suffixes], kind="stable")]

    same = np.ones((count, width + 1), bool)
    same[:, -1] = False
    same[1:, :-1] = rows[order[1:]] == rows[order[:-1]]
    same[:1] = False
    return order, same.argmin(axis=1)


def classes(order: np.ndarray, common: np.ndarray, depth: int) -> np.ndarray:
    """For each row, the number of its class of rows that agree in their first ``depth`` bytes."""
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(common < depth) if depth else 0
    return number
