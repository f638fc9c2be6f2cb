"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts are hashed to 64-bit fingerprints without a shuffle. Fingerprints are deduplicated before the
similarity search, so any number of exact duplicates is searched only once. Groups are joined back
to the documents with salted joins that split hot keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import hash_strings
from tillsight.llm.hamming_join import find_spanning_edges
from tillsight.llm.text import (
    LOWER_CASE,
    quoted_column,
    apply_text_udf,
    split_words,
    sanitize_text,
)
from tillsight.operators.components import connected_components
from tillsight.operators.joins import Lookup
from tillsight.runtime import checkpoint, checkpoint_with_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def fingerprint(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words``
    consecutive words joined by spaces, or all the words of a shorter text. A bit is set if it is set
    in the XXH64 of more than half of the shingles, including duplicates. Null or blank text gives zero.
    """

    def compute_simhash(texts: pa.Array) -> dict:
        words = split_words(texts, LOWER_CASE)
        doc_indices, starts = words.windows(shingle_words)
        num_windows = max(0, len(words.values) - shingle_words + 1)
        shingles = pc.binary_join_element_wise(
            *(words.values[i:][:num_windows] for i in range(shingle_words)), " "
        )
        short_rows = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
        short_shingles = pc.binary_join(
            pa.LargeListArray.from_arrays(words.bounds, words.values).take(short_rows),
            " ",
        )
        hashes = np.concatenate(
            [hash_strings(shingles)[starts], hash_strings(short_shingles)]
        )
        return {
            "bits": _majority_bits(
                hashes, np.concatenate([doc_indices, short_rows]), len(texts)
            )
        }

    return apply_text_udf(compute_simhash, "bits long", sanitize_text(text))["bits"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, :func:`fingerprint` and ``component_id`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum integer key in the row's connected component. Null and blank texts are matched like any
    other. Rows with a null key are grouped as usual; a group with only null keys has a null id.
    Duplicate rows are preserved, and other columns are ignored.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words, key, text)
    grouped_df = _find_group_representatives(fingerprints_df, max_distance).attach(
        fingerprints_df, "salt", "left"
    )
    component_id = F.coalesce("leader.doc_id", "rank.doc_id")
    return grouped_df.select(
        "rank.doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` to one row per group of :func:`near_duplicate_groups`, preserving all columns.

    The row with the minimum key is kept, with null keys sorted last. Ties are broken by hash, and
    identical rows are kept only once. ``docs`` is read twice.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words, key, text)
    grouped_df = _find_group_representatives(fingerprints_df, max_distance).attach(
        fingerprints_df, "salt"
    )
    join_keys = [
        F.coalesce("rank.doc_id", F.lit(0)).alias("id"),
        F.col("rank.digest").alias("digest"),
    ]
    dedup_flags = grouped_df.groupBy(*join_keys).agg(
        F.expr("every(rank = leader) AS leads"), F.count("*").alias("rows")
    )
    dedup_flags = Lookup(
        dedup_flags.where("NOT leads OR rows > 1"), "id", "digest", matches="rows"
    )

    rows_df = docs.select(
        F.struct("*").alias("row"),
        _dedup_sort_key(key, text),
        F.spark_partition_id().alias("salt"),
    )
    flagged_df = dedup_flags.attach(
        rows_df.select("row", "salt", *join_keys), "salt", "left"
    )
    deduped_df = flagged_df.where("leads IS NULL").select("row")
    if not dedup_flags.table.where("leads").isEmpty():
        canonical_row = F.min_by("row", F.xxhash64(F.col("row").cast("string")))
        deduped_df = deduped_df.union(
            flagged_df.where("leads")
            .groupBy("id", "digest")
            .agg(canonical_row.alias("row"))
            .select("row")
        )
    return deduped_df.select("row.*")


def _dedup_sort_key(key: str, text: str) -> Column:
    """Build the sort key for rows within a group, using a text hash to break ties between equal keys."""
    doc_id = quoted_column(key).cast("long")
    digest = F.xxhash64(
        doc_id.isNull(), quoted_column(text).isNull(), quoted_column(text)
    )
    return F.struct(
        doc_id.isNull().alias("keyless"), doc_id.alias("doc_id"), digest.alias("digest")
    ).alias("rank")


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, key: str, text: str
) -> DataFrame:
    fingerprints_df = docs.select(
        _dedup_sort_key(key, text),
        fingerprint(text, shingle_words).alias("fingerprint"),
    )
    return checkpoint(
        fingerprints_df.withColumn("salt", F.monotonically_increasing_id())
    )


def _find_group_representatives(fingerprints: DataFrame, max_distance: int) -> Lookup:
    """Build a lookup from each duplicate or near-duplicate fingerprint to the minimum ``rank`` in its group."""
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        F.min("rank").alias("first"), F.count("*").alias("rows")
    )
    distinct_df, num_distinct = checkpoint_with_count(distinct_df)
    components_df = connected_components(
        find_spanning_edges(distinct_df, num_distinct, max_distance)
    ).toDF("fingerprint", "component")
    members_df = distinct_df.join(components_df, "fingerprint", "left").where(
        "component IS NOT NULL OR rows > 1"
    )
    members_df = checkpoint(members_df)
    connected_df = members_df.where("component IS NOT NULL")
    groups_df = connected_df.groupBy("component").agg(
        F.min("first").alias("leader"), F.count("*").alias("members")
    )
    resolved_df = Lookup(groups_df, "component", matches="members").attach(
        connected_df, "fingerprint"
    )
    isolated_df = members_df.where("component IS NULL").withColumn(
        "leader", F.col("first")
    )
    return Lookup(
        resolved_df.unionByName(isolated_df).select("fingerprint", "leader", "rows"),
        "fingerprint",
        matches="rows",
    )


def _majority_bits(
    hashes: np.ndarray, doc_indices: np.ndarray, num_docs: int
) -> np.ndarray:
    """Return the bits set in over half of each document's hashes, counted with one histogram per byte position."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    byte_lanes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    bin_offsets = doc_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + lane, minlength=num_docs * 256).reshape(num_docs, 256)
        @ byte_to_bits
        for lane in byte_lanes
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(doc_indices, minlength=num_docs)[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
