"""Tests for benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import sort_rows, edge_case_rows, prose
from tillsight.llm.decontamination import find_contamination
from tillsight.llm.wu_manber import WuManber

BENCHMARK_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(docs, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in docs:
        words = tokenize(text)
        hits = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hits), sorted(matched_ids), bool(
            hits
        ) and 20 * len(hits) >= len(words)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(0, 2), max_size=400),
    st.lists(st.integers(0, 2), min_size=9),
    st.integers(1, 9),
)
def test_wu_manber_finds_every_occurrence(text, source, length):
    starts = list(
        {
            tuple(source[pos : pos + length]): pos
            for pos in range(len(source) - length + 1)
        }.values()
    )
    matches = WuManber(np.array(source), np.array(starts), length).search(
        np.array(text, int)
    )
    patterns = list(enumerate(source[start : start + length] for start in starts))
    expected = [
        (pos, i)
        for pos in range(len(text))
        for i, pattern in patterns
        if text[pos : pos + length] == pattern
    ]
    assert sorted(zip(*matches, strict=True)) == expected


def test_wu_manber_skips_most_positions_in_non_matching_text(monkeypatch):
    matcher = WuManber(np.arange(100), np.arange(88), 13)
    probes = []
    original_slots = matcher._slots
    monkeypatch.setattr(
        matcher,
        "_slots",
        lambda words, starts: probes.extend(starts) or original_slots(words, starts),
    )
    assert (
        len(matcher.search(np.arange(1000, 51_000))[0]) == 0
        and len(probes) < 50_000 / 9
    )


@pytest.mark.parametrize("broadcast_bytes", [2**25, 500])
def test_contamination_matches_brute_force_regardless_of_broadcast_limit(
    table, set_limits, broadcast_bytes
):
    set_limits(broadcast_bytes=broadcast_bytes)
    random = Random(3)
    items = [
        (i, prose(random, n_words))
        for i, n_words in enumerate([1, 2, 5, 12, 13, 14, 40, 40], start=5)
    ]
    items += [
        (100, items[-1][1]),
        (100, prose(random, 20)),
        (None, prose(random, 15)),
        (101, None),
        (102, "?!"),
    ]
    docs = []
    for doc_id in range(120):
        excerpt = (random.choice(items)[1] or "").split()[random.choice([0, 0, 1]) :][
            : random.choice([12, 13, 99])
        ]
        prefix, suffix = (prose(random, random.choice([0, 3, 200])) for _ in range(2))
        docs.append(
            (doc_id, f"{prefix} {', '.join(excerpt).replace('a', 'A')}\n{suffix}")
        )
    flagged_df = find_contamination(table(docs), table(items, BENCHMARK_SCHEMA))
    assert sort_rows(flagged_df.select(*RESULT_COLUMNS).collect()) == sort_rows(
        brute_force_contamination(docs, items)
    )


def test_spans_merge_without_crossing_document_boundaries(spark, table):
    docs = spark.createDataFrame(
        [(1, "a b a b x a b"), (2, "a b x a"), (3, "b")], "doc_id long, text string"
    )
    flagged_df = find_contamination(
        docs.coalesce(1), table([(1, "a b")], BENCHMARK_SCHEMA)
    )
    assert [list(map(tuple, row.spans)) for row in flagged_df.collect()] == [
        [(0, 4), (5, 7)],
        [(0, 2)],
        [],
    ]


def test_handles_edge_case_rows_and_empty_input(table, odd_docs):
    items = [(1, edge_case_rows()[5][1][-200:]), (2, edge_case_rows()[6][1])]
    flagged_df = find_contamination(odd_docs, table(items, BENCHMARK_SCHEMA))
    assert sort_rows(flagged_df.select(*RESULT_COLUMNS).collect()) == sort_rows(
        brute_force_contamination(edge_case_rows(), items)
    )
    assert (
        find_contamination(odd_docs, table([], BENCHMARK_SCHEMA))
        .where("n_hit > 0 OR contaminated")
        .isEmpty()
    )
    assert find_contamination(table([]), table(items, BENCHMARK_SCHEMA)).collect() == []
