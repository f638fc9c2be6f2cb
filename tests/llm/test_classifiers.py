"""Tests for the quality and toxicity classifiers: brute-force component checks and held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import INSULTS, sort_rows, insulting, junk, edge_case_rows, prose
from tillsight.llm.arrays import lengths_to_offsets, hash_strings
from tillsight.llm.block_max import BlockMaxIndex, SparseVectors
from tillsight.llm.examples import sample_labelled_examples
from tillsight.llm.quality_classifier import TrainingConfig, fit_quality_model
from tillsight.llm.subwords import Subwords
from tillsight.llm.tfidf import OTHER_WORD_WEIGHT, fit_idf
from tillsight.llm.toxicity import (
    ToxicityConfig,
    fit_logistic_curve,
    fit_toxicity_model,
)

LABELS_SCHEMA = "doc_id long, label int"
SMALL_TRAINING_CONFIG = TrainingConfig(bucket_bits=14, task_bytes=50_000, steps=1500)


def labelled(positive_fn, negative_fn, n_docs=300, seed=1):
    random = Random(seed)
    generators = [
        positive_fn if doc_id % 3 == 0 else negative_fn for doc_id in range(n_docs)
    ]
    docs = [
        (doc_id, generate(random, random.randint(20, 120)))
        for doc_id, generate in enumerate(generators)
    ]
    return docs, [
        (doc_id, int(generate is positive_fn))
        for doc_id, generate in enumerate(generators)
    ]


def accuracy(model, table, positive_fn, negative_fn, threshold):
    docs, labels = labelled(positive_fn, negative_fn, 150, seed=2)
    scores = dict(model.transform(table(docs)).select("doc_id", "score").collect())
    return np.mean([(scores[doc_id] >= threshold) == label for doc_id, label in labels])


@pytest.fixture(scope="module")
def quality(table):
    docs, labels = labelled(prose, junk)
    return fit_quality_model(
        table(docs), table(labels, LABELS_SCHEMA), "label", SMALL_TRAINING_CONFIG
    )


@pytest.fixture(scope="module")
def toxicity(table):
    docs, labels = labelled(insulting, prose)
    return fit_toxicity_model(
        table(docs + edge_case_rows()),
        table([*labels, (-5, 0), (9004, 0)], LABELS_SCHEMA),
        "label",
    )


def test_sampling_skips_null_unknown_and_conflicting_labels_and_respects_limit(table):
    docs = table(
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")]
    )
    labels = table(
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 7), (6, 1), (None, 1)],
        LABELS_SCHEMA,
    )
    assert sort_rows(sample_labelled_examples(docs, labels, "label", 10).collect()) == [
        ("", 0, 2),
        ("a", 1, 1),
    ]
    assert sample_labelled_examples(docs, labels, "label", 1).count() == 1


def test_subword_features_include_unigrams_bigrams_and_character_ngrams():
    features = Subwords(pa.array(["où est", "", "a a a", "est"]), bits=20)
    # <où> has 2 + 1 character n-grams and <est> has 3 + 2 + 1; each word also adds a unigram and a bigram.
    assert features.sizes.tolist() == [3 + 6 + 4, 0, 3 * 3, 6 + 2]
    vectors = np.random.default_rng(0).normal(size=(2**20, 2))
    bags = features.bags()
    np.testing.assert_allclose(
        features.average(vectors),
        [weights @ vectors[ids] for ids, weights in bags],
        atol=1e-6,
    )
    assert len(np.intersect1d(bags[0][0], bags[3][0])) == 6 + 1


def test_distributed_quality_training_is_accurate_and_independent_of_partitioning(
    quality, table
):
    assert accuracy(quality, table, prose, junk, 0.3) >= 0.98
    docs, labels = labelled(prose, junk)
    retrained = fit_quality_model(
        table(docs[::-1]).coalesce(1),
        table(labels, LABELS_SCHEMA),
        "label",
        SMALL_TRAINING_CONFIG,
    )
    np.testing.assert_array_equal(retrained.vectors, quality.vectors)


def test_detects_toxic_text_and_returns_toxic_neighbours(toxicity, table):
    assert accuracy(toxicity, table, insulting, prose, 0.7) >= 0.98
    prediction = toxicity.transform(
        table([(1, f"You {INSULTS[0].upper()}S, the {INSULTS[1]}!")])
    ).first()
    similarities = [neighbour.similarity for neighbour in prediction.evidence]
    assert prediction.score > 0.9 and {
        neighbour.label for neighbour in prediction.evidence
    } == {1}
    assert (
        similarities == sorted(similarities, reverse=True)
        and len(similarities) == ToxicityConfig().neighbours
    )


def test_benign_words_in_toxic_near_duplicates_are_not_treated_as_toxic(table):
    docs, labels = labelled(insulting, prose)
    toxic_text = f"{insulting(Random(5), 200)} zebra quartz"
    docs += [(1000 + i, f"{toxic_text} copy{i}") for i in range(150)]
    labels += [(1000 + i, 1) for i in range(150)]
    model = fit_toxicity_model(
        table(docs),
        table(labels, LABELS_SCHEMA),
        "label",
        ToxicityConfig(max_postings=150),
    )
    assert model.transform(table([(1, "zebra quartz")])).first().evidence == []
    assert 100 < len(model.index.weights) <= 150


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_scores_every_edge_case_row(name, request, odd_docs):
    model = request.getfixturevalue(name)
    scored_df = model.transform(odd_docs)
    assert scored_df.columns.count("score") == 1 and "a.b" in scored_df.columns
    rows = scored_df.select("doc_id", "text", "score").collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(edge_case_rows())
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1
    assert model.transform(odd_docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    "fit, score", [(fit_quality_model, 0.5), (fit_toxicity_model, 0.1)]
)
def test_empty_training_set_yields_passing_default_score(fit, score, table):
    model = fit(table([]), table([], LABELS_SCHEMA), "label")
    assert model.transform(table([(1, "some words")])).first().score == pytest.approx(
        score
    )


def test_tfidf_vectors_use_corpus_wide_document_frequencies(table):
    texts = ["Oaf, oaf and dolts", "the dolt", "nothing", "oaf", ""]
    terms = ["oaf", "dolt"]
    hashes = hash_strings(pa.array(terms))
    vocabulary = fit_idf(table(list(enumerate(texts))), np.sort(hashes))
    weights = {
        term: (1 + math.log(count)) * (1 + math.log(6 / 3))
        for term, count in Counter(oaf=2, dolt=1).items()
    }
    norm = math.hypot(*weights.values(), OTHER_WORD_WEIGHT)
    vectors = vocabulary.vectors(pa.array(texts))
    assert vectors.bounds.tolist() == [0, 2, 3, 3, 4, 4]
    assert vectors.weights[:2] == pytest.approx(
        [weights[terms[i]] / norm for i in np.argsort(hashes)]
    )


def to_sparse_vectors(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        lengths_to_offsets((matrix > 0).sum(1)), terms, matrix[rows, terms]
    )


@pytest.mark.parametrize(
    "rows, density, k", [(0, 0.2, 3), (2, 0.5, 5), (700, 0.03, 10), (700, 0.6, 100)]
)
def test_block_max_search_matches_brute_force_with_ties(rows, density, k):
    random = np.random.default_rng(rows + k)
    indexed, queries = (
        random.integers(1, 4, (n, 40)) * (random.random((n, 40)) < density) / 4
        for n in (rows, 200)
    )
    neighbour_ids, scores = BlockMaxIndex(to_sparse_vectors(indexed)).nearest(
        to_sparse_vectors(queries), k
    )
    exact_scores = np.pad(queries @ indexed.T, ((0, 0), (0, k)))
    top_k = np.argsort(-exact_scores, axis=1, kind="stable")[:, :k]
    np.testing.assert_array_equal(scores, np.take_along_axis(exact_scores, top_k, 1))
    np.testing.assert_array_equal(neighbour_ids, np.where(scores > 0, top_k, -1))


def test_block_max_search_prunes_low_scoring_blocks(monkeypatch):
    index = BlockMaxIndex(to_sparse_vectors(np.linspace(1, 0.1, 6400)[:, None]))
    calls = []
    original_score = index._score
    monkeypatch.setattr(
        index, "_score", lambda *args: calls.append(args) or original_score(*args)
    )
    assert (
        index.nearest(to_sparse_vectors(np.ones((1, 1))), 5)[0].tolist()
        == [[0, 1, 2, 3, 4]]
        and len(calls) == 1
    )


def test_calibration_recovers_known_logistic_curve():
    votes = np.linspace(0, 1, 11)
    positives = 100_000 / (1 + np.exp(3 - 7 * votes))
    curve = fit_logistic_curve(
        np.tile(votes, 2),
        np.repeat([1, 0], 11),
        np.append(positives, 100_000 - positives),
    )
    assert curve == pytest.approx((7, -3), abs=0.01)
