"""Feature hashing of words, word bigrams and character n-grams (Joulin et al., 2016)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm.arrays import (
    lengths_to_offsets,
    get_byte_buffers,
    expand_ranges,
    hash_strings,
    splitmix64,
    segment_sums,
)
from tillsight.llm.text import split_words

NGRAM_LENGTHS = range(3, 6)


class Subwords:
    """The features of a batch of texts, each hashed to one of ``2 ** bits`` buckets.

    Each word contributes a unigram, the character n-grams of ``<word>``, and a bigram with the
    preceding word. Case and punctuation are preserved because they help identify low-quality text.
    """

    def __init__(self, texts: pa.Array, bits: int) -> None:
        self.bits = bits
        self.words = split_words(texts)
        self.codes, unique_words = self.words.coded()
        self.ngrams, self.ngram_bounds = self._character_ngrams(unique_words)
        word_hashes = hash_strings(unique_words)
        self.whole_words = self._bucket(word_hashes)
        current_hashes = word_hashes[self.codes]
        previous_hashes = np.roll(current_hashes, 1)
        previous_hashes[self.words.bounds[:-1][self.words.counts > 0]] = 0
        # Hashing the difference maps all repeated-word bigrams to one vector, which generalizes to unseen words.
        self.pairs = self._bucket(splitmix64(current_hashes - previous_hashes))
        self.sizes = segment_sums(
            np.diff(self.ngram_bounds)[self.codes] + 2, self.words.bounds
        )

    def average(self, vectors: np.ndarray) -> np.ndarray:
        """Mean-pool the feature ``vectors`` of each text. Texts with no words get a zero vector."""
        word_sums = (
            segment_sums(vectors.take(self.ngrams, 0), self.ngram_bounds, np.float64)
            + vectors[self.whole_words]
        )
        text_sums = segment_sums(
            word_sums.take(self.codes, 0) + vectors.take(self.pairs, 0),
            self.words.bounds,
            np.float64,
        )
        return text_sums / np.maximum(self.sizes, 1)[:, None]

    def bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct feature buckets and their relative frequencies."""
        row_keys = self.words.owners() << self.bits
        word_indices, ngram_indices = expand_ranges(
            self.ngram_bounds[self.codes], self.ngram_bounds[self.codes + 1]
        )
        features = [
            row_keys[word_indices] | self.ngrams[ngram_indices],
            row_keys | self.whole_words[self.codes],
            row_keys | self.pairs,
        ]
        keys, counts = np.unique(np.concatenate(features), return_counts=True)
        row_indices, buckets = np.divmod(keys, 2**self.bits)
        split_points = np.searchsorted(row_indices, np.arange(1, len(self.sizes)))
        frequencies = (counts / self.sizes[row_indices]).astype(np.float32)
        return list(
            zip(
                np.split(buckets.astype(np.int32), split_points),
                np.split(frequencies, split_points),
                strict=True,
            )
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.bits)).astype(np.int32)

    def _character_ngrams(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        padded_words = pc.binary_join_element_wise("<", words, ">", "")
        code_points = np.frombuffer(
            get_byte_buffers(padded_words)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        lengths = pc.utf8_length(padded_words).to_numpy()
        remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(
            len(code_points)
        )
        hashes = np.zeros(len(code_points), np.uint64)
        buckets = []
        for length in range(1, NGRAM_LENGTHS.stop):
            hashes = (hashes + np.roll(code_points, 1 - length)) * np.uint64(
                0x9E3779B97F4A7C15
            )
            if length in NGRAM_LENGTHS:
                buckets.append(self._bucket(hashes))
        counts = sum(np.maximum(lengths - length + 1, 0) for length in NGRAM_LENGTHS)
        return np.column_stack(buckets)[
            remaining_chars[:, None] >= NGRAM_LENGTHS
        ], lengths_to_offsets(counts)
