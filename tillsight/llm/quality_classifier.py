"""A document quality classifier based on learned subword embeddings.

A document is represented by the mean embedding of its hashed words and character n-grams, which a
softmax layer maps to class probabilities. Training uses parallel stochastic gradient descent
(Zinkevich et al., 2010): each task runs SGD on its partition of the examples from the same initial
parameters, and Spark averages the results. Scoring is one narrow pass with a broadcast model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.examples import sample_labelled_examples
from tillsight.llm.subwords import Subwords
from tillsight.llm.text import (
    apply_text_udf,
    text_chunks,
    sanitize_text,
    with_struct_fields,
)
from tillsight.runtime import checkpoint_with_metrics, share

NUM_CLASSES = 2
# Parameters are averaged in this many slices, so that no task holds the full model of every partition.
PARAMETER_SLICES = 64
# Features take about 100x the memory of their text, so they are extracted in small chunks.
CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Attributes:
        max_examples: maximum number of labelled documents to train on.
        bucket_bits, dimensions: the model has ``2 ** bucket_bits`` embeddings of size ``dimensions``.
        task_bytes: target bytes of training text per task.
        steps: number of single-example SGD updates per task, over shuffled epochs.
        learning_rate: initial learning rate, which decays linearly to zero.
    """

    max_examples: int = 10_000
    bucket_bits: int = 18
    dimensions: int = 8
    task_bytes: int = 6 * 2**20
    steps: int = 10_000
    learning_rate: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier.

    ``vectors`` has one embedding per hash bucket; ``output`` has one row per dimension plus a final bias row.
    """

    vectors: np.ndarray
    output: np.ndarray

    def transform(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``score`` column to ``docs``: the probability of label 1, based only on the full text.

        A null, empty or blank text embeds to the zero vector, so its score depends only on the bias.
        """
        bucket_bits = len(self.vectors).bit_length() - 1
        bias = self.output[-1]
        # The output layer is linear, so it can be applied to the embeddings before they are averaged.
        broadcast_logits = share(docs.sparkSession, self.vectors @ self.output[:-1])

        def score_batch(texts: pa.Array) -> dict:
            return {
                "score": _softmax(
                    Subwords(texts, bucket_bits).average(broadcast_logits.value) + bias
                )[:, 1]
            }

        return with_struct_fields(
            docs,
            apply_text_udf(
                score_batch, "score double", sanitize_text(text), size=CHUNK_BYTES
            ),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    training: TrainingConfig = TrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train a text classifier for the 0/1 column ``label`` on at most ``training.max_examples`` labelled documents.

    Null and duplicate keys and labels are handled as in :func:`sample_labelled_examples`. With no
    training examples, the model scores every text 0.5.
    """
    examples_df = sample_labelled_examples(
        docs, labels, label, training.max_examples, key, text
    )
    examples_df, metrics = checkpoint_with_metrics(
        examples_df, bytes=F.sum(F.octet_length("text").cast("long") + 1)
    )
    num_buckets = 2**training.bucket_bits
    dimensions = training.dimensions
    parameters = np.zeros(
        num_buckets * dimensions + (dimensions + 1) * NUM_CLASSES, np.float32
    )

    def train_partition(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("example_id")
        chunks = text_chunks(rows["text"].combine_chunks(), CHUNK_BYTES)
        bags = [
            bag
            for _, chunk in chunks
            for bag in Subwords(chunk, training.bucket_bits).bags()
        ]
        model = train_sgd(bags, rows["label"].to_numpy(), training)
        slices = np.array_split(
            np.concatenate([model.vectors.ravel(), model.output.ravel()]),
            PARAMETER_SLICES,
        )
        task_ids = np.full(len(slices), rows["task"][0].as_py())
        return pa.table(
            {
                "slice": np.arange(len(slices)),
                "task": task_ids,
                "values": [part.tobytes() for part in slices],
            }
        )

    def average_slice(rows: pa.Table) -> pa.Table:
        values = [
            np.frombuffer(part, np.float32)
            for part in rows.sort_by("task")["values"].to_pylist()
        ]
        return pa.table(
            {"slice": rows["slice"][:1], "values": [np.mean(values, 0).tobytes()]}
        )

    if num_tasks := math.ceil((metrics["bytes"] or 0) / training.task_bytes):
        partitioned_df = examples_df.withColumn(
            "task", F.pmod(F.hash("example_id"), F.lit(num_tasks))
        ).repartitionById(num_tasks, "task")
        slices_df = partitioned_df.groupBy("task").applyInArrow(
            train_partition, "slice long, task long, values binary"
        )
        averaged_df = slices_df.groupBy("slice").applyInArrow(
            average_slice, "slice long, values binary"
        )
        parameters = np.frombuffer(
            b"".join(values for _, values in sorted(averaged_df.collect())), np.float32
        )
    embeddings, output_layer = np.split(parameters, [num_buckets * dimensions])
    return QualityModel(
        embeddings.reshape(num_buckets, dimensions),
        output_layer.reshape(dimensions + 1, NUM_CLASSES),
    )


def train_sgd(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    training: TrainingConfig,
) -> QualityModel:
    """Train the embeddings and output layer with SGD, minimising the cross-entropy loss on ``labels``."""
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((2**training.bucket_bits, training.dimensions), np.float32)
    weights = rng.normal(
        0, training.dimensions**-0.5, (training.dimensions, NUM_CLASSES)
    ).astype(np.float32)
    bias = np.zeros(NUM_CLASSES, np.float32)
    targets = np.eye(NUM_CLASSES, dtype=np.float32)[labels]
    # Mean pooling over many embeddings dampens each update, so scale up their learning rate.
    lr_scale = 1 / float(
        np.median([freqs @ freqs for _, freqs in bags if len(freqs)] or [1])
    )
    epoch_orders = [
        rng.permutation(len(bags)) for _ in range(math.ceil(training.steps / len(bags)))
    ]
    lr_schedule = np.linspace(
        training.learning_rate, 0, training.steps, dtype=np.float32
    )
    for example_index, lr in zip(
        np.concatenate(epoch_orders), lr_schedule, strict=False
    ):
        buckets, freqs = bags[example_index]
        bag_embeddings = embeddings.take(buckets, 0)
        doc_embedding = freqs @ bag_embeddings
        scaled_error = lr * (
            targets[example_index] - _softmax(doc_embedding @ weights + bias)
        )
        embeddings[buckets] = bag_embeddings + np.outer(
            freqs, lr_scale * (weights @ scaled_error)
        )
        weights += np.outer(doc_embedding, scaled_error)
        bias += scaled_error
    return QualityModel(embeddings, np.vstack([weights, bias]))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)
