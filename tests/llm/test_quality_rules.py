"""Tests for the quality rules: base counts against a Python reference, and divergence filtering of prose and junk."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    FUNCTION_WORDS,
    VOCABULARY,
    sort_rows,
    junk,
    edge_case_rows,
    prose,
)
from tillsight.llm.quality_rules import (
    apply_quality_rules,
    fit_references,
    jensen_shannon_distance,
)

SCHEMA = "doc_id long, text string, lang string"
COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_counts(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def references(table):
    """Fit reference distributions for two synthetic languages, where the second is the first reversed."""
    random = Random(1)
    docs = [(doc_id, prose(random, 150), "on") for doc_id in range(60)]
    return fit_references(
        table(docs + [(-doc_id, text[::-1], "no") for doc_id, text, _ in docs], SCHEMA)
    )


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[9, 0], [0, 4], [3, 3]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_references_rank_function_words_first_per_language(references):
    assert set(references["on"].words[:8]) == set(FUNCTION_WORDS)
    assert set(references["no"].words[:8]) == {word[::-1] for word in FUNCTION_WORDS}
    assert references["on"].word_shares[:8].sum() == pytest.approx(0.3, abs=0.02)
    assert (
        references["on"].word_shares.sum()
        == pytest.approx(1)
        == references["on"].class_shares.sum()
    )


def test_flags_low_quality_documents_and_selects_reference_language(table, references):
    random = Random(2)
    cases = [
        (prose(random, 50), "on", True, "on"),
        (prose(random, 2000), "on", True, "on"),
        (prose(random, 49), "on", False, "on"),
        (prose(random, 300).upper(), "on", False, "on"),
        ("### ".join(prose(random, 300).split()), "on", False, "on"),
        (" ".join(random.choices(VOCABULARY, k=300)), "on", False, "on"),
        (prose(random, 300), "no", False, "no"),
        (prose(random, 300)[::-1], "unknown", True, "no"),
        (prose(random, 300), None, True, "on"),
        (None, "on", False, None),
    ]
    result_df = apply_quality_rules(
        table([(i, *case[:2]) for i, case in enumerate(cases)], SCHEMA), references
    )
    assert [
        (row.kept, row.reference) for row in result_df.orderBy("doc_id").collect()
    ] == [case[2:] for case in cases]


def test_counts_match_python_reference(table, references):
    random = Random(3)
    docs = [(doc_id, junk(random, random.randint(1, 80))) for doc_id in range(30)]
    docs += [
        (doc_id, "".join(random.choices("aab| \n\n\r\x0b\u00a0", k=120)))
        for doc_id in range(30, 90)
    ]
    counts_df = apply_quality_rules(
        table([(*doc, "on") for doc in docs], SCHEMA), references
    ).select(*COUNT_COLUMNS)
    assert sort_rows(counts_df.collect()) == sort_rows(
        expected_counts(*doc) for doc in docs
    )


def test_handles_edge_case_rows_and_empty_input(table, odd_docs):
    result_df = apply_quality_rules(odd_docs, fit_references(odd_docs))
    assert sort_rows(result_df.select(*COUNT_COLUMNS).collect()) == sort_rows(
        expected_counts(*row) for row in edge_case_rows()
    )
    assert fit_references(table([], SCHEMA)) == {}
    assert (
        apply_quality_rules(odd_docs, {})
        .where("kept = base_failed OR reference IS NOT NULL")
        .isEmpty()
    )
    assert apply_quality_rules(table([], SCHEMA), {}).collect() == []
