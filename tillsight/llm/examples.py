"""Select labelled training examples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.text import quoted_column, sanitize_text
from tillsight.operators.sampling import sample_exact
from tillsight.runtime import checkpoint_with_count


def in_fold(fold: int, num_folds: int, key_col: str = "doc_id") -> Column:
    """Return whether the CRC-32 of the key as a string, modulo ``num_folds``, equals ``fold``; false for null keys."""
    return F.coalesce(
        F.crc32(quoted_column(key_col).cast("string").cast("binary")) % num_folds
        == fold,
        F.lit(False),
    )


def sample_labelled_examples(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_examples: int,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample up to ``max_examples`` documents by key hash and return ``text``, ``label`` and ``example_id``.

    Drops null keys, labels other than 0 and 1, keys with conflicting labels and keys missing from
    ``docs_df``. Duplicate keys keep the lexicographically smallest text. Keys are sampled first and
    then broadcast, so only the sampled texts are shuffled.
    """
    example_id = quoted_column(key_col).cast("long").alias("example_id")
    valid_labels_df = labels_df.select(
        example_id, quoted_column(label_col).cast("int").alias("label")
    ).where("label IN (0, 1)")
    label_range_df = valid_labels_df.groupBy("example_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    eligible_df = (
        label_range_df.where("label = highest")
        .drop("highest")
        .join(docs_df.select(example_id).distinct(), "example_id")
    )
    eligible_df, row_count = checkpoint_with_count(eligible_df)
    sampled_df = sample_exact(
        eligible_df, "example_id", max_examples, row_count=row_count
    )
    texts_df = docs_df.select(example_id, quoted_column(text_col).alias("text")).join(
        F.broadcast(sampled_df), "example_id"
    )
    examples_df = texts_df.groupBy("example_id", "label").agg(
        F.min(sanitize_text("text")).alias("text")
    )
    return examples_df.select("text", "label", "example_id")
