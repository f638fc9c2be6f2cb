"""Toxicity scoring with a weighted k-nearest-neighbour classifier.

Abusive terms make up a small part of a long text, so neighbours over the full vocabulary share a
topic rather than a label. Similarity therefore uses only terms selected for their association with
the label. The search over those terms is exact: a broadcast block-max index returns the examples
with the highest TF-IDF cosine similarity. Their weighted vote is calibrated to a probability, and
the neighbours are returned as evidence.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import (
    hash_windows,
    hash_strings,
    group_into_lists,
    splitmix64,
)
from tillsight.llm.block_max import BlockMaxIndex, SparseVectors
from tillsight.llm.examples import sample_labelled_examples
from tillsight.llm.text import (
    LOWER_ALPHANUMERIC,
    map_texts,
    apply_text_udf,
    split_words,
    sanitize_text,
    with_struct_fields,
)
from tillsight.llm.tfidf import Vocabulary, select_terms, fit_idf
from tillsight.operators.ranking import add_running_total
from tillsight.runtime import checkpoint, checkpoint_with_metrics, share

# Prior weight for "not toxic", so that a few distant neighbours cannot dominate the vote.
DOUBT = 0.5
# Hold out one in N examples from term selection, so that their votes are representative of unseen text.
CALIBRATION_EVERY = 5
# Number of MinHash seeds. An example is dropped if one with a lower id has the same MinHash for any seed.
DEDUP_SEEDS = 3
DEDUP_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityConfig:
    """Size limits and hyperparameters for the toxicity model.

    Attributes:
        max_examples, max_postings: limits on the number of rows and vector entries in the labelled
            sample. They also bound the size of the broadcast index, at about 33 bytes per posting.
        max_terms, min_evidence, min_odds_ratio: see :func:`select_terms`.
        neighbours: number of nearest examples used to score a document.
    """

    max_examples: int = 30_000
    max_postings: int = 1_000_000
    max_terms: int = 20_000
    min_evidence: float = 12.0
    min_odds_ratio: float = 20.0
    neighbours: int = 24


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted k-NN model: the example index, row-aligned ids and labels, and logistic calibration coefficients."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def transform(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1 based only on the full text, and ``evidence`` to ``docs``.

        The evidence lists the neighbours, nearest first, with ties broken by index order. A text that
        shares no term with any example, including a null or empty text, has no neighbours and gets
        the lowest score.
        """
        broadcast_model = share(docs.sparkSession, self)
        schema = "score double, evidence array<struct<example_id: long, label: int, similarity: double>>"
        return with_struct_fields(
            docs,
            apply_text_udf(
                lambda texts: broadcast_model.value.judge(texts),
                schema,
                sanitize_text(text),
            ),
        )

    def judge(self, texts: pa.Array) -> dict:
        rows, similarities = self.index.nearest(
            self.vocabulary.vectors(texts), self.neighbours
        )
        found = rows >= 0
        fields = [
            self.example_ids[rows[found]],
            self.labels[rows[found]],
            similarities[found],
        ]
        neighbours = pa.StructArray.from_arrays(
            fields, ["example_id", "label", "similarity"]
        )
        return {
            "score": _sigmoid(
                self.slope * self.votes(rows, similarities) + self.intercept
            ),
            "evidence": group_into_lists(neighbours, np.nonzero(found)[0], len(texts)),
        }

    def votes(self, rows: np.ndarray, similarities: np.ndarray) -> np.ndarray:
        """Return the square root of the weighted vote share for label 1.

        A neighbour at cosine distance d has weight (1 - d)².
        """
        weights = similarities**2
        return np.sqrt(
            (weights * np.append(self.labels, 0)[rows]).sum(1)
            / (weights.sum(1) + DOUBT)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    fitting: ToxicityConfig = ToxicityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit the model on a bounded sample of documents with a 0/1 ``label``, computing IDF over all ``docs``.

    Null and duplicate keys and labels are handled as in :func:`sample_labelled_examples`. Exact and
    near duplicates are removed; otherwise every word of a frequently duplicated text would appear to
    predict its label. If no term is selected, all texts score approximately the positive class rate,
    or 0.1 if there are no examples.
    """
    examples = _deduplicate_examples(
        sample_labelled_examples(docs, labels, label, fitting.max_examples, key, text)
    )
    examples, class_counts = checkpoint_with_metrics(
        examples.withColumn(
            "calibrates", F.pmod(F.hash("example_id"), F.lit(CALIBRATION_EVERY)) == 0
        ),
        positives=F.expr("count_if(label = 1 AND NOT calibrates)"),
        negatives=F.expr("count_if(label = 0 AND NOT calibrates)"),
    )
    criteria = fitting.min_evidence, fitting.min_odds_ratio, fitting.max_terms
    terms = select_terms(
        examples.where("NOT calibrates"),
        class_counts["positives"],
        class_counts["negatives"],
        *criteria,
    )
    model = _index_examples(examples, fit_idf(docs, terms, text), fitting)
    return _calibrate(model, examples.where("calibrates"))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    def compute_minhashes(texts: pa.Array) -> dict:
        words = split_words(texts, LOWER_ALPHANUMERIC)
        word_ids, distinct_words = words.coded()
        doc_indices, starts = words.windows(DEDUP_SHINGLE_WORDS)
        shingles = hash_windows(
            hash_strings(distinct_words)[word_ids], starts, DEDUP_SHINGLE_WORDS
        )
        minhashes = splitmix64(hash_strings(texts), np.arange(DEDUP_SEEDS)[:, None])
        for seed, row in enumerate(minhashes):
            np.minimum.at(row, doc_indices, splitmix64(shingles, seed))
        return {
            "marks": pa.FixedSizeListArray.from_arrays(
                minhashes.T.ravel().view(np.int64), DEDUP_SEEDS
            )
        }

    with_signatures = checkpoint(
        with_struct_fields(
            examples,
            apply_text_udf(compute_minhashes, "marks array<long>", F.col("text")),
        )
    )
    hashes = with_signatures.select("example_id", F.explode("marks").alias("mark"))
    min_id_per_hash = hashes.groupBy("mark").agg(
        F.min("example_id").alias("example_id")
    )
    canonical_ids = (
        min_id_per_hash.groupBy("example_id")
        .count()
        .where(F.col("count") == DEDUP_SEEDS)
    )
    return with_signatures.join(
        F.broadcast(canonical_ids), "example_id", "semi"
    ).select(*examples.columns)


def _index_examples(
    examples: DataFrame, vocabulary: Vocabulary, fitting: ToxicityConfig
) -> ToxicityModel:
    vector = apply_text_udf(
        lambda texts: vocabulary.vectors(texts).to_lists(),
        "terms array<int>, weights array<double>",
        F.col("text"),
    )
    vectors = (
        with_struct_fields(examples, vector)
        .where("size(terms) > 0")
        .select("example_id", "label", "terms", "weights")
    )
    vectors, metrics = checkpoint_with_metrics(vectors, postings=F.sum(F.size("terms")))
    if (metrics["postings"] or 0) > fitting.max_postings:
        with_running_total = add_running_total(
            vectors, [F.xxhash64("example_id")], F.size("terms"), "before"
        )
        vectors = with_running_total.where(
            F.col("before") + F.size("terms") <= fitting.max_postings
        )
    # Sort by highest-weighted term so that examples sharing it are adjacent, which tightens the block bounds.
    main_term = F.element_at(
        "terms", F.array_position("weights", F.array_max("weights")).cast("int")
    )
    table = vectors.withColumns(
        {"main_term": main_term, "draw": F.xxhash64("example_id")}
    ).toArrow()
    table = table.sort_by([("main_term", "ascending"), ("draw", "ascending")])
    index = BlockMaxIndex(
        SparseVectors.from_lists(
            table["terms"].combine_chunks(), table["weights"].combine_chunks()
        )
    )
    return ToxicityModel(
        vocabulary,
        index,
        table["example_id"].to_numpy(),
        table["label"].to_numpy(),
        fitting.neighbours,
    )


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the calibration curve to the leave-one-out votes for ``examples``."""
    broadcast_model = share(examples.sparkSession, model)

    def compute_leave_one_out_votes(
        texts: pa.Array, labels: pa.Array, example_ids: pa.Array
    ) -> dict:
        model = broadcast_model.value
        rows, similarities = model.index.nearest(
            model.vocabulary.vectors(texts), model.neighbours + 1
        )
        is_excluded = (
            np.append(model.example_ids, 0)[rows] == example_ids.to_numpy()[:, None]
        )
        is_excluded[:, -1] |= ~is_excluded.any(1)
        return {
            "vote": model.votes(rows, np.where(is_excluded, 0, similarities)).round(3),
            "label": labels,
        }

    votes = map_texts(
        examples.select("text", "label", "example_id"),
        compute_leave_one_out_votes,
        "vote double, label int",
    )
    vote_counts = np.array(
        sorted(votes.groupBy("vote", "label").count().collect()), float
    ).reshape(-1, 3)
    slope, intercept = fit_logistic_curve(*vote_counts.T)
    return replace(model, slope=slope, intercept=intercept)


def fit_logistic_curve(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the Platt scaling slope and intercept for (vote, label) pairs weighted by ``counts``.

    Two pseudo-observations at each end, with targets 0.1 and 0.9, keep the coefficients finite and
    make the score track the vote when there are few real examples.
    """
    inputs = np.column_stack([np.append(votes, [0, 1]), np.ones(len(votes) + 2)])
    targets = np.append(labels, [0.1, 0.9])
    counts = np.append(counts, [2, 2])
    coefficients = np.zeros(2)
    for _ in range(100):
        scores = _sigmoid(inputs @ coefficients)
        hessian = inputs.T @ (
            inputs * (counts * scores * (1 - scores))[:, None]
        ) + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (counts * (targets - scores)))
        coefficients += step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
