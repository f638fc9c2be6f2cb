"""Unsupervised quality rules based on a document's distance from its language's reference distribution.

A language's reference is the corpus-wide mean of two histograms: character classes, and the
language's most common words versus all others. Prose is close to both. Symbol runs, all-caps text
and tables deviate on the first; menus and keyword lists, which lack function words, on the second.
"""

from __future__ import annotations

import string
import unicodedata
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import (
    get_byte_buffers,
    coverage_mask,
    factorize_rows,
    segment_sums,
)
from tillsight.llm.text import (
    map_texts,
    apply_text_udf,
    split_words,
    sanitize_text,
    with_struct_fields,
)
from tillsight.runtime import checkpoint, share

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
CHARACTER_CLASSES = (
    "space",
    "symbol",
    "lower",
    "upper",
    "uncased",
    "digit",
    "punctuation",
    "other",
)
# Maps a Unicode category, or a one-letter major category, to its character class.
CATEGORY_CLASSES = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "punctuation",
}
REPEAT_WINDOW_WORDS = 3
# Fixed-point weight of each document in its reference. Integer sums do not depend on aggregation order.
DOCUMENT_WEIGHT = 2**24
# Minimum relative frequency of a common word, which limits each language to 1,000 of them.
MIN_WORD_SHARE = 0.001


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to pass the quality filter.

    Attributes:
        min_words, max_repeat_percent: the base rules. Histograms of shorter documents are too sparse
            to compare, and those of more repetitive documents are misleading.
        max_class_distance, max_word_distance: maximum Jensen-Shannon distances, from 0 to 1, for a
            very long document. Shorter documents get an extra tolerance of ``chance_factor`` times
            the divergence expected from sampling noise.
        common_words, max_languages: maximum number of words per reference, and of references.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    max_word_distance: float = 0.2
    chance_factor: float = 1.5
    common_words: int = 16
    max_languages: int = 256


@dataclass(frozen=True)
class ReferenceDistribution:
    """Relative frequencies of character classes and of common ``words``, with a final bin for all other words."""

    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


def fit_references(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    text: str = "text",
    language: str = "lang",
) -> dict[str, ReferenceDistribution]:
    """Fit reference distributions for the most frequent languages on all documents that pass the base rules.

    Rows are weighted equally, regardless of length. Rows without a language are grouped under the
    empty string.
    """

    def sum_batch_weights(texts: pa.Array, languages: pa.Array) -> dict:
        counts = _TextCounts(texts)
        languages = languages.dictionary_encode()
        weights = DOCUMENT_WEIGHT * ~counts.fail_base(thresholds)
        lang_ids = languages.indices.to_numpy().astype(np.int64)
        forms = counts.forms.dictionary_encode()
        doc_indices = counts.words.owners()
        items = pa.concat_arrays([pa.array(CHARACTER_CLASSES), forms.dictionary])
        class_keys = lang_ids[:, None] * len(items) + np.arange(len(CHARACTER_CLASSES))
        class_weights = (
            weights[:, None]
            * counts.classes
            // np.maximum(counts.classes.sum(1, keepdims=True), 1)
        )
        word_keys = (
            lang_ids[doc_indices] * len(items)
            + len(CHARACTER_CLASSES)
            + forms.indices.to_numpy()[counts.codes]
        )
        word_weights = -(-weights // np.maximum(counts.words.counts, 1))[doc_indices]
        rows = pa.table(
            {
                "key": np.append(class_keys, word_keys),
                "weight": np.append(class_weights, word_weights),
            }
        )
        sums = (
            rows.group_by("key", use_threads=False)
            .aggregate([("weight", "sum")])
            .filter(pc.field("weight_sum") > 0)
        )
        group_lang_ids, group_item_ids = np.divmod(sums["key"].to_numpy(), len(items))
        return {
            "language": languages.dictionary.take(group_lang_ids),
            "is_word": group_item_ids >= len(CHARACTER_CLASSES),
            "item": items.take(group_item_ids),
            "weight": sums["weight_sum"].to_numpy(),
        }

    texts_df = docs.select(
        sanitize_text(text).alias("text"), sanitize_text(language).alias("language")
    )
    partials_df = map_texts(
        texts_df,
        sum_batch_weights,
        "language string, is_word boolean, item string, weight long",
    )
    sums_df = checkpoint(
        partials_df.groupBy("language", "is_word", "item").agg(
            F.sum("weight").alias("weight")
        )
    )
    totals_df = (
        sums_df.where("is_word").groupBy("language").agg(F.sum("weight").alias("total"))
    )
    top_languages_df = totals_df.orderBy(F.desc("total"), "language").limit(
        thresholds.max_languages
    )
    freqs_df = sums_df.join(F.broadcast(top_languages_df), "language").withColumn(
        "share", F.expr("weight / total")
    )
    is_common = (F.col("share") >= MIN_WORD_SHARE) & (F.col("item") != "")
    freqs_by_lang = defaultdict(lambda: ({}, {}))
    for row in freqs_df.where(~F.col("is_word") | is_common).collect():
        freqs_by_lang[row.language][row.is_word][row.item] = row.share
    return {
        name: _build_reference(*freqs_by_lang[name], thresholds.common_words)
        for name in sorted(freqs_by_lang)
    }


def apply_quality_rules(
    docs: DataFrame,
    references: Mapping[str, ReferenceDistribution],
    thresholds: QualityThresholds = QualityThresholds(),
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Add text statistics, reference distances and a pass flag to ``docs``. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in ``SYMBOLS``),
      ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
      in a trigram that occurs more than once);
    - ``base_failed``: too few words, or too many repeated ones. A null or empty text has no words;
    - ``reference``: the document's language, or the nearest one if that has no reference, and the
      ``class_distance`` and ``word_distance`` to it. All are null if there are no words or no references;
    - ``kept``: the document passes the base rules and neither distance exceeds its threshold.
    """
    broadcast_refs = share(docs.sparkSession, dict(references))

    def evaluate_batch(texts: pa.Array, languages: pa.Array) -> dict:
        counts = _TextCounts(texts)
        names, distances, limits = _compare_to_references(
            counts, languages.cast(pa.string()), broadcast_refs.value, thresholds
        )
        base_failed = counts.fail_base(thresholds)
        return {
            "n_words": counts.words.counts,
            "word_chars": counts.classes.sum(1)
            - counts.classes[:, CHARACTER_CLASSES.index("space")],
            "n_symbols": counts.classes[:, CHARACTER_CLASSES.index("symbol")],
            "n_dup_lines": _count_repeated_lines(texts),
            "n_repeat_words": counts.repeated_words,
            "base_failed": base_failed,
            "kept": ~base_failed & ~(distances > limits).any(0),
            "reference": pa.array(names, pa.string()),
            "class_distance": pa.array(distances[0], from_pandas=True),
            "word_distance": pa.array(distances[1], from_pandas=True),
        }

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,"
        " kept boolean, reference string, class_distance double, word_distance double"
    )
    return with_struct_fields(
        docs,
        apply_text_udf(
            evaluate_batch, schema, sanitize_text(text), sanitize_text(language)
        ),
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance (0 to 1) from each row of ``counts`` to distribution ``reference``."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(-1)

    probs = counts / counts.sum(1, keepdims=True)
    return np.sqrt(
        np.clip(
            entropy((probs + reference) / 2)
            - (entropy(probs) + entropy(reference)) / 2,
            0,
            1,
        )
    )


class _TextCounts:
    """Word and character class counts for a batch of texts.

    ``forms`` holds the normalised words: lowercased, with leading and trailing punctuation stripped.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words = split_words(texts)
        self.codes, vocabulary = self.words.coded()
        self.forms = pc.ascii_trim(pc.utf8_lower(vocabulary), string.punctuation)
        self.classes = _count_classes(texts)
        doc_indices, starts = self.words.windows(REPEAT_WINDOW_WORDS)
        ngram_ids = factorize_rows(
            [doc_indices, *(self.codes[starts + i] for i in range(REPEAT_WINDOW_WORDS))]
        )
        starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        is_repeated = coverage_mask(
            starts, starts + REPEAT_WINDOW_WORDS, len(self.codes)
        )
        self.repeated_words = segment_sums(is_repeated, self.words.bounds)

    def fail_base(self, thresholds: QualityThresholds) -> np.ndarray:
        n_words = self.words.counts
        return (n_words < thresholds.min_words) | (
            100 * self.repeated_words > thresholds.max_repeat_percent * n_words
        )

    def word_histograms(self, rows: np.ndarray, words: list[str]) -> np.ndarray:
        """Count occurrences of ``words`` in each text at ``rows``, with a final bin for all other words."""
        bins = (
            pc.index_in(self.forms, pa.array(words, pa.string()))
            .fill_null(len(words))
            .to_numpy()
        )
        row_codes = pa.LargeListArray.from_arrays(self.words.bounds, self.codes).take(
            rows
        )
        flat_bins = (
            pc.list_parent_indices(row_codes).to_numpy() * (len(words) + 1)
            + bins[row_codes.values.to_numpy()]
        )
        return np.bincount(flat_bins, minlength=len(rows) * (len(words) + 1)).reshape(
            len(rows), -1
        )


def _compare_to_references(
    counts: _TextCounts,
    languages: pa.Array,
    references: dict[str, ReferenceDistribution],
    thresholds: QualityThresholds,
) -> tuple:
    """Return each text's reference language, its class and word distances, and the limits on those distances."""
    names = np.full(len(languages), None)
    distances, limits = np.full((2, 2, len(languages)), np.nan)
    declared_indices = (
        pc.index_in(languages, pa.array(list(references), pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    for ref_index, (name, reference) in enumerate(references.items()):
        rows = np.flatnonzero(
            ((declared_indices == ref_index) | (declared_indices < 0))
            & (counts.words.counts > 0)
        )
        if not len(rows):
            continue
        class_counts = counts.classes[rows]
        word_counts = counts.word_histograms(rows, reference.words)
        pairs = (class_counts, reference.class_shares), (
            word_counts,
            reference.word_shares,
        )
        ref_distances = np.stack([jensen_shannon_distance(*pair) for pair in pairs])
        tolerance = thresholds.chance_factor * np.stack(
            [
                _expected_sampling_divergence(class_counts),
                _expected_sampling_divergence(word_counts),
            ]
        )
        ref_limits = np.sqrt(
            np.square([[thresholds.max_class_distance], [thresholds.max_word_distance]])
            + tolerance
        )
        is_closer = ~(ref_distances.sum(0) >= distances[:, rows].sum(0))
        rows = rows[is_closer]
        names[rows], distances[:, rows], limits[:, rows] = (
            name,
            ref_distances[:, is_closer],
            ref_limits[:, is_closer],
        )
    return names, distances, limits


def _expected_sampling_divergence(histograms: np.ndarray) -> np.ndarray:
    """Return the expected squared distance between each sample and the distribution it was drawn from."""
    return (histograms.shape[1] - 1) / (8 * np.log(2) * histograms.sum(1))


def _build_reference(
    class_freqs: dict[str, float], word_freqs: dict[str, float], top_k: int
) -> ReferenceDistribution:
    class_shares = np.array([class_freqs.get(name, 0.0) for name in CHARACTER_CLASSES])
    top_words = sorted(word_freqs, key=lambda word: (-word_freqs[word], word))[:top_k]
    word_shares = [word_freqs[word] for word in top_words]
    return ReferenceDistribution(
        class_shares / class_shares.sum(),
        top_words,
        np.array([*word_shares, max(0.0, 1 - sum(word_shares))]),
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    category_class = CATEGORY_CLASSES.get(category) or CATEGORY_CLASSES.get(
        category[0], "other"
    )
    class_name = (
        "space"
        if character in WHITE_SPACE
        else "symbol" if character in SYMBOLS else category_class
    )
    return CHARACTER_CLASSES.index(class_name)


def _count_classes(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        get_byte_buffers(texts)[0].tobytes().decode().encode("utf-32-le"), np.int32
    )
    class_lookup = np.bincount(code_points)
    num_classes = len(CHARACTER_CLASSES)
    unique_code_points = np.flatnonzero(class_lookup)
    class_lookup[unique_code_points] = [
        _classify_character(chr(code_point)) for code_point in unique_code_points
    ]
    flat_bins = np.repeat(
        np.arange(len(texts)) * num_classes, pc.utf8_length(texts).to_numpy()
    ) + class_lookup.take(code_points)
    return np.bincount(flat_bins, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    keys = (
        pc.list_parent_indices(lines).to_numpy() << 32
    ) | lines.values.dictionary_encode().indices.to_numpy()
    keys = np.sort(keys[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))
