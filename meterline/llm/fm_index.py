"""A full-text index over a shard's words: counts and finds phrases without scanning."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


class FMIndex:
    """Index of word codes (1 and up) in which 0 separates stretches; phrases never cross a 0.

    The Burrows-Wheeler transform is held as a wavelet matrix, one row of running bit counts
    for each bit of a code.  Suffix positions are kept for every 16th word and for the first
    word of a stretch; any other position is found by walking back to one of them.
    """

    def __init__(self, codes: np.ndarray):
        codes = np.concatenate([[0], codes, [0]]).astype(np.int32)
        n = len(codes)
        order = _suffix_order(codes)
        self.before = codes[order - 1]
        self.first_row = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=int(codes.max()) + 2))])
        self.levels = []
        column = self.before
        for bit in reversed(range(max(1, int(codes.max()).bit_length()))):
            ones = (column >> bit & 1).astype(bool)
            counts = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])
            self.levels.append((bit, n - int(counts[-1]), counts))
            column = np.concatenate([column[~ones], column[ones]])
        sampled = (order % SAMPLE_EVERY == 0) | (self.before == 0)
        self.sample_rank = np.concatenate([[0], np.cumsum(sampled, dtype=np.int32)])
        self.samples = order[sampled]

    def rank(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each code precedes the suffixes before each row."""
        start = np.zeros_like(rows)
        for bit, zeros, ones in self.levels:
            up = (codes >> bit & 1).astype(bool)
            rows = np.where(up, zeros + ones[rows], rows - ones[rows])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return rows - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the suffixes that begin with each phrase.

        ``phrases`` has a row per phrase, filled with zeros on the left.  The search goes
        backward from the last word, for all phrases at once.
        """
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.before), dtype=np.int64)
        known = (phrases <= self.before.max()).all(axis=1)
        high[~known] = 0
        for column in phrases.T[::-1]:
            on = np.flatnonzero((column > 0) & (low < high))
            codes = column[on]
            low[on] = self.first_row[codes] + self.rank(codes, low[on])
            high[on] = self.first_row[codes] + self.rank(codes, high[on])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the indexed codes of the suffixes at these rows."""
        rows = rows.copy()
        found = np.zeros(len(rows), dtype=np.int64)
        open_ = np.arange(len(rows))
        steps = 0
        while len(open_):
            at = rows[open_]
            sampled = self.sample_rank[at + 1] > self.sample_rank[at]
            found[open_[sampled]] = self.samples[self.sample_rank[at[sampled]]] + steps
            open_, at = open_[~sampled], at[~sampled]
            codes = self.before[at]
            rows[open_] = self.first_row[codes] + self.rank(codes, at)
            steps += 1
        return found - 1  # the index puts a separator before the first code


def _suffix_order(codes: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order.  Every separator counts as a word of its own.

    The sorted length doubles in each round, and a comparison ends at a separator at the
    latest, so the rounds follow the longest stretch and not the whole text.
    """
    n = len(codes)
    separators = np.cumsum(codes == 0)
    rank = np.where(codes == 0, separators - 1, codes.astype(np.int64) + separators[-1])
    length = 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[:-length] = rank[length:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        changes = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = changes
        if changes[-1] == n - 1:
            return order
        length *= 2
