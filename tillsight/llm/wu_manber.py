"""Multi-pattern matching (Wu and Manber, 1994) over sequences of word ids."""

from __future__ import annotations

import numpy as np

from tillsight.llm.arrays import hash_windows

# Words per chunk of text. Each chunk has a cursor, and all cursors advance in one vectorised step.
LANE_WORDS = 128


class WuManber:
    """Finds all occurrences of the distinct patterns ``words[start:start + length]``.

    Each cursor inspects only the last block of its window. The shift table gives the distance the
    window must advance before that block could be part of any pattern. When the shift is zero, the
    suffix and prefix block hashes select a bucket of patterns, which are compared word by word.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, length: int) -> None:
        self.words = words
        self.starts = starts.astype(np.int32)
        self.length = length
        self.block = min(3, (length + 1) // 2)
        self.last_block = length - self.block
        self.bits = min(26, (8 * len(starts) * (self.last_block + 1)).bit_length())
        self.shifts = np.full(
            2**self.bits, self.last_block + 1, np.min_scalar_type(length)
        )
        for offset in range(self.last_block + 1):
            self.shifts[self._slots(words, starts + offset)] = self.last_block - offset
        keys = self._bucket_keys(words, starts)
        self.patterns = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.patterns]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match in ``text``."""
        positions = self._candidates(text)
        keys = self._bucket_keys(text, positions)
        bucket_cursors = np.searchsorted(self.keys, keys)
        bucket_ends = np.searchsorted(self.keys, keys, "right")
        matches = np.full(len(positions), -1)
        pending = np.flatnonzero(bucket_cursors < bucket_ends)
        while len(pending):
            patterns = self.patterns[bucket_cursors[pending]]
            text_starts, pattern_starts = positions[pending], self.starts[patterns]
            is_match = np.all(
                [
                    text[text_starts + offset] == self.words[pattern_starts + offset]
                    for offset in range(self.length)
                ],
                axis=0,
            )
            matches[pending[is_match]] = patterns[is_match]
            bucket_cursors[pending] += 1
            pending = pending[
                ~is_match & (bucket_cursors[pending] < bucket_ends[pending])
            ]
        return positions[matches >= 0], matches[matches >= 0]

    def _candidates(self, text: np.ndarray) -> np.ndarray:
        num_windows = len(text) - self.length + 1
        cursors = np.arange(0, num_windows, LANE_WORDS)
        ends = np.minimum(cursors + LANE_WORDS, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(text, cursors + self.last_block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < ends
            cursors = cursors[in_bounds]
            ends = ends[in_bounds]
        return np.concatenate(candidates)

    def _slots(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return hash_windows(words, starts, self.block) >> (64 - self.bits)

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffixes, prefixes = (
            hash_windows(words, starts + offset, self.block)
            for offset in (self.last_block, 0)
        )
        return (suffixes << 32) | (prefixes >> 32)
