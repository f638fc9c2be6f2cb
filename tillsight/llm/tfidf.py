"""TF-IDF vectors over a vocabulary of the terms that predict a label."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import (
    lengths_to_offsets,
    hash_strings,
    find_sorted_indices,
    segment_sums,
)
from tillsight.llm.block_max import SparseVectors
from tillsight.llm.text import LOWER_ALPHANUMERIC, map_texts, split_words, sanitize_text

# Each word's prefix is also counted as a stem, so that inflected and compound forms match.
STEM_CHARACTERS = 4
# Weight of each out-of-vocabulary word. These words contribute only to the vector norm, so an
# isolated term in a long text weighs less than the same term in a short one.
OTHER_WORD_WEIGHT = 0.5


@dataclass(frozen=True)
class Vocabulary:
    """Term hashes in ascending order and their inverse document frequencies."""

    terms: np.ndarray
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Return the in-vocabulary entries of each text's L2-normalized ``(1 + ln count) * idf`` vector."""
        tf = count_terms(texts, self.terms)
        weights = (1 + np.log(tf.counts)) * self.idf[tf.numbers]
        squared_norms = (
            np.bincount(tf.owners, weights**2, len(texts))
            + OTHER_WORD_WEIGHT**2 * tf.other_words
        )
        offsets = lengths_to_offsets(np.bincount(tf.owners, minlength=len(texts)))
        return SparseVectors(
            offsets, tf.numbers, weights / np.sqrt(squared_norms)[tf.owners]
        )


@dataclass(frozen=True)
class TermCounts:
    """Sparse term frequencies: ``terms[numbers[i]]`` occurs ``counts[i]`` times in text ``owners[i]``.

    ``other_words`` holds the number of out-of-vocabulary words in each text.
    """

    terms: np.ndarray
    owners: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    other_words: np.ndarray


def count_terms(texts: pa.Array, terms: np.ndarray | None = None) -> TermCounts:
    """Count lowercased words and their stems, restricted to ``terms`` (hashes in ascending order) if given."""
    words = split_words(pc.utf8_lower(texts), LOWER_ALPHANUMERIC)
    codes, unique_words = words.coded()
    stems = pc.utf8_slice_codeunits(
        unique_words, 0, STEM_CHARACTERS
    ).dictionary_encode()
    word_hashes = hash_strings(unique_words)
    stem_hashes = hash_strings(stems.dictionary)
    if terms is None:
        terms = np.union1d(word_hashes, stem_hashes)
    word_ids = find_sorted_indices(terms, word_hashes)
    stem_ids = find_sorted_indices(terms, stem_hashes)[stems.indices.to_numpy()]
    term_ids = np.stack([word_ids, np.where(stem_ids == word_ids, -1, stem_ids)]).take(
        codes, axis=1
    )
    keys, counts = np.unique(
        ((words.owners() << 32) | term_ids)[term_ids >= 0], return_counts=True
    )
    return TermCounts(
        terms,
        keys >> 32,
        keys & 0xFFFFFFFF,
        counts,
        segment_sums((term_ids < 0).all(0), words.bounds),
    )


def select_terms(
    examples_df: DataFrame,
    num_positives: int,
    num_negatives: int,
    min_llr: float,
    min_odds_ratio: float,
    max_terms: int,
) -> np.ndarray:
    """Select terms that predict label 1 in ``examples_df`` (``text``, ``label``) (Yang and Pedersen, 1997).

    A term needs an odds ratio of at least ``min_odds_ratio`` and a log-likelihood ratio statistic
    (LLR; Dunning, 1993) of at least ``min_llr``. Returns the sorted hashes of the top ``max_terms`` by LLR.
    """
    if not num_positives or not num_negatives:
        return np.empty(0, np.uint64)

    def count_docs_by_label(texts: pa.Array, labels: pa.Array) -> dict:
        tf = count_terms(texts)
        counts = np.bincount(
            2 * tf.numbers + labels.to_numpy()[tf.owners], minlength=2 * len(tf.terms)
        )
        return {
            "term": tf.terms.view(np.int64),
            "negative": counts[0::2],
            "positive": counts[1::2],
        }

    partial_counts_df = map_texts(
        examples_df.select("text", "label"),
        count_docs_by_label,
        "term long, negative long, positive long",
    )
    counts_df = partial_counts_df.groupBy("term").agg(
        *(F.sum(name).cast("double").alias(name) for name in ("positive", "negative"))
    )
    pos_with_term = F.col("positive")
    neg_with_term = F.col("negative")
    pos_without_term = num_positives - pos_with_term
    neg_without_term = num_negatives - neg_with_term
    split_log_likelihood = _log_likelihood(
        pos_with_term, neg_with_term
    ) + _log_likelihood(pos_without_term, neg_without_term)
    llr = 2 * (
        split_log_likelihood
        - _log_likelihood(F.lit(num_positives), F.lit(num_negatives))
    )
    meets_odds_ratio = (
        pos_with_term * neg_without_term
        >= min_odds_ratio * neg_with_term * pos_without_term
    )
    top_terms_df = (
        counts_df.where(meets_odds_ratio & (llr >= min_llr))
        .orderBy(-llr, "term")
        .limit(max_terms)
    )
    return np.sort(
        np.array([row.term for row in top_terms_df.collect()], np.int64).view(np.uint64)
    )


def fit_idf(
    docs_df: DataFrame, terms: np.ndarray, text_col: str = "text"
) -> Vocabulary:
    """Compute the smoothed inverse document frequencies of ``terms`` over all of ``docs_df``."""

    def count_docs(texts: pa.Array) -> dict:
        counts = np.append(
            np.bincount(count_terms(texts, terms).numbers, minlength=len(terms)),
            len(texts),
        )
        return {"slot": np.flatnonzero(counts), "docs": counts[counts > 0]}

    partial_counts_df = map_texts(
        docs_df.select(sanitize_text(text_col).alias("text")),
        count_docs,
        "slot long, docs long",
    )
    doc_counts = np.zeros(len(terms) + 1)
    for slot, total in partial_counts_df.groupBy("slot").agg(F.sum("docs")).collect():
        doc_counts[slot] = total
    return Vocabulary(terms, 1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1])))


def _log_likelihood(positives: Column, negatives: Column) -> Column:
    """Return the Bernoulli log-likelihood of the two counts at their observed rate."""
    return sum(
        F.when(count > 0, count * F.log(count / (positives + negatives))).otherwise(0)
        for count in (positives, negatives)
    )
