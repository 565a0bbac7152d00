"""Suffix arrays by two-stage sorting, with numpy.

Only suffixes that are smaller than the one after them are sorted directly.
The others follow by going through the buckets of first bytes in order: what
stands before a suffix that is already in place comes next in its own bucket.
"""

from __future__ import annotations

import numpy as np

WORD = 8


def packed_words(text: np.ndarray, room: int) -> np.ndarray:
    """For each position, the next eight bytes as one integer that sorts as they do."""
    padded = np.concatenate([text, np.zeros(room + WORD, np.uint8)])
    words = np.zeros(len(text) + room, np.uint64)
    for i in range(WORD):
        words = (words << np.uint64(8)) | padded[i:i + len(words)]
    return words


def _sort_directly(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes, a word at a time, as long as there are ties."""
    order = at[np.argsort(words[at], kind="stable")]
    first = np.ones(len(order) + 1, bool)
    first[1:-1] = words[order[1:]] != words[order[:-1]]
    for done in range(WORD, depth, WORD):
        tied = np.flatnonzero(~(first[:-1] & first[1:]))
        if not len(tied):
            break
        group, key = np.cumsum(first[:-1])[tied], words[order[tied] + done]
        sequence = np.lexsort((key, group))
        order[tied], key = order[tied[sequence]], key[sequence]
        first[tied[1:]] |= key[1:] != key[:-1]
    return order


def _rising(text: np.ndarray) -> np.ndarray:
    """Positions of suffixes that are smaller than the next one."""
    # A suffix's first byte differs from the next one's, or the run it starts decides.
    last = len(text) - 1
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), last)
    rises = (ends < last) & (text[ends] < text[np.minimum(ends + 1, last)])
    return np.flatnonzero(np.repeat(rises, np.diff(ends, prepend=-1))).astype(np.int32)


def suffix_array(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes, in order of their first ``depth`` bytes at least."""
    n = len(text)
    direct = _sort_directly(words, _rising(text), depth)
    borders = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1], np.int32))
    placed = []
    for byte in range(256):
        moved = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int32)
        bucket = []
        while len(moved):
            bucket.append(moved)
            moved = moved[moved > 0] - 1
            moved = moved[text[moved] == byte]
        bucket.append(direct[borders[byte]:borders[byte + 1]])
        here = np.concatenate(bucket)
        placed.append(here)
        before = here[here > 0] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        found, starts = np.unique(text[before], return_index=True)
        for value, some in zip(found, np.split(before, starts[1:]), strict=False):
            waiting[value].append(some)
    return np.concatenate(placed)


def shares_prefix(words: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares its first ``length`` bytes with a neighbour in the order.

    ``length`` must be a multiple of eight. The order may leave suffixes out.
    Indexed by position.
    """
    pair = np.arange(len(order) - 1)
    for done in range(0, length, WORD):
        pair = pair[words[order[pair] + done] == words[order[pair + 1] + done]]
    shared = np.zeros(len(words), bool)
    shared[order[pair]] = True
    shared[order[pair + 1]] = True
    return shared
