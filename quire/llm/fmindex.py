"""A compressed full-text index over words, searched backwards.

The words before all places of a text, in the order of what follows them there (the
Burrows-Wheeler transform), lie in a wavelet tree of packed bits.  A search starts at the
end of a passage and takes one word at a time to its left: each step turns the range of
places that go on like the passage so far into the range of those that also have the next
word.  Many passages are searched at once, so numpy does the steps.
"""

from __future__ import annotations

import numpy as np

from quire.llm.texts import ranks


class WaveletTree:
    """How often a value occurs before a place of an array, in one step per bit."""

    def __init__(self, values: np.ndarray):
        self.bits = int(values.max(initial=1)).bit_length()
        self.levels = []
        for bit in reversed(range(self.bits)):
            ones = (values >> bit) & 1 == 1
            packed = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.levels.append((packed, before.astype(np.int32), int(len(ones) - ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])
        # where each value's group begins in the last level
        self.first = np.zeros(1 << self.bits, np.int64)
        new = np.flatnonzero(np.diff(values, prepend=-1))
        self.first[values[new]] = new

    def rank(self, values: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each value how often it occurs before the place; it must occur somewhere."""
        at = places.astype(np.int64)
        for bit, (packed, before, zeros) in zip(reversed(range(self.bits)), self.levels):
            block = at >> 6
            inside = packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[block] + np.bitwise_count(inside)
            at = np.where((values >> bit) & 1 == 1, zeros + ones, at - ones)
        return at - self.first[values]


class WordIndex:
    """Index of ``text``, an array of word numbers from 1 on in which 0 ends each passage.

    Places are ordered by the ``window`` words that start there, then by position, so that
    passages of up to that length can be looked up and the first place of a range of
    whole windows is the earliest.
    """

    def __init__(self, text: np.ndarray, window: int):
        ahead = lambda values, n: np.concatenate([values[n:], np.zeros(min(n, len(values)), values.dtype)])
        order, length = text.astype(np.int64), 1
        while 2 * length < window:
            order, length = ranks(order, ahead(order + 1, length)), 2 * length
        if length < window - 1:  # the two halves overlap
            order = ranks(order, ahead(order + 1, window - 1 - length))
        last = ahead(text.astype(np.int64), window - 1)
        self.window = window
        self.places = np.argsort(order * (int(text.max(initial=0)) + 1) + last, kind="stable")
        # for each place in order the range of those that share all but the window's last word
        shared = order[self.places]
        new = np.flatnonzero(np.diff(shared, prepend=-1))
        group = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(text))))
        self.shared_from, self.shared_to = new[group], np.append(new[1:], len(text))[group]
        self.text = text
        self.before = WaveletTree(text[self.places - 1])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of places for passages with one more word on their left."""
        found = self.before.rank(np.concatenate([words, words]), np.concatenate([low, high]))
        start = self.smaller[words]
        return start + found[: len(words)], start + found[len(words) :]

    def repeats(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each place of the text whether its whole window also occurs earlier.

        Only windows within the passages ``starts`` to ``ends`` (exclusive) are looked at, each
        passage being part of the text.  A match longer than the window is cut to it by widening
        the range to all places that share the window but for its last word.
        """
        found = np.zeros(len(self.text), bool)
        order = np.argsort(starts - ends, kind="stable")  # long ones first
        ends, lengths = ends[order], (ends - starts)[order]
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.text))
        for step in range(int(lengths.max(initial=0))):
            active = int(np.searchsorted(-lengths, -step))
            low, high = low[:active], high[:active]
            if step >= self.window:
                low, high = self.shared_from[low], self.shared_to[low]
            at = ends[:active] - 1 - step
            low, high = self.extend(self.text[at], low, high)
            if step >= self.window - 1:
                found[at] = self.places[low] < at
        return found
