"""Detect benchmark contamination in training documents.

The benchmark's word windows (n-grams) are compiled into Wu-Manber tables and broadcast, so documents
are searched map-side. Documents are never shuffled, so a passage shared by millions of them cannot
create a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.arrays import (
    lengths_to_offsets,
    coverage_mask,
    expand_ranges,
    group_into_lists,
    factorize_rows,
    segment_sums,
)
from tillsight.llm.text import (
    LOWER_ALPHANUMERIC,
    Words,
    quoted_column,
    apply_text_udf,
    split_words,
    sanitize_text,
    with_struct_fields,
)
from tillsight.llm.wu_manber import WuManber
from tillsight.operators.ranking import add_running_total
from tillsight.runtime import checkpoint, share
from tillsight.session import Limits

WINDOW_WORDS = 13
HIT_PERCENT = 5
SPANS_TYPE = "array<struct<start: long, end: long>>"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    hit_percent: int = HIT_PERCENT,
    text_col: str = "text",
) -> DataFrame:
    """Find the words in ``docs_df`` covered by a window of a ``benchmark_df`` item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter. Adds these columns:

    - ``n_words`` and ``n_hit``: the total word count, and the number of words inside any matched window;
    - ``spans``: contiguous runs of matched words, as zero-based, end-exclusive word positions;
    - ``item_ids``: the ids of the matched items, as sorted strings;
    - ``contaminated``: true if ``n_hit`` is positive and at least ``hit_percent`` percent of ``n_words``.

    Null text has no words, so a null document is clean and a null item matches nothing. Duplicate item
    ids are reported once, and a null id is reported as an empty string. A benchmark larger than the
    session's ``broadcast_bytes`` is searched in chunks, with the same result.
    """
    empty_matches = F.expr(
        f"struct(cast(array() AS {SPANS_TYPE}) AS spans, cast(array() AS array<string>) AS item_ids)"
    )
    annotated_df = with_struct_fields(docs_df, empty_matches)
    for chunk_index, items in enumerate(_iter_benchmark_chunks(benchmark_df)):
        matches = _match_windows(
            docs_df.sparkSession, BenchmarkWindows(items, window_words), text_col
        )
        annotated_df = with_struct_fields(
            checkpoint(annotated_df) if chunk_index else annotated_df, matches
        )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= hit_percent * F.col("n_words")
    )
    return annotated_df.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct("item_ids")),
            "contaminated": is_contaminated,
        }
    )


def _match_windows(
    spark: SparkSession, windows: BenchmarkWindows, text_col: str
) -> Column:
    windows_bc = share(spark, windows)
    schema = f"n_words long, n_hit long, spans {SPANS_TYPE}, item_ids array<string>"
    return apply_text_udf(
        lambda *arrays: windows_bc.value.mark(*arrays),
        schema,
        sanitize_text(text_col),
        F.col("spans"),
        F.col("item_ids"),
    )


def _iter_benchmark_chunks(benchmark_df: DataFrame) -> Iterator[pa.Table]:
    """Collect the benchmark in chunks that exceed the broadcast limit by at most one item."""
    max_bytes = Limits.of(benchmark_df.sparkSession).broadcast_bytes
    items_df = benchmark_df.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text("text").alias("text")
    )
    item_bytes = F.octet_length("text").cast("long") + F.octet_length("item_id") + 8
    if (items_df.agg(F.sum(item_bytes)).first()[0] or 0) <= max_bytes:
        yield items_df.toArrow()
        return
    chunked_df = add_running_total(
        items_df, ["item_id", F.xxhash64("text")], item_bytes, "before"
    )
    chunked_df = checkpoint(
        chunked_df.withColumn("part", F.floor(quoted_column("before") / max_bytes))
    )
    for (chunk_id,) in chunked_df.select("part").distinct().collect():
        yield chunked_df.where(quoted_column("part") == chunk_id).toArrow()


class BenchmarkWindows:
    """An index of benchmark windows, with one matcher per length so short items do not limit the shift distance."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        self.item_ids = items["item_id"].combine_chunks().cast(pa.string())
        words = split_words(items["text"].combine_chunks(), LOWER_ALPHANUMERIC)
        codes, self.vocabulary = words.coded()
        lengths = np.minimum(words.counts, window_words)
        self.matchers = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_rows, starts = words.windows(length)
            item_rows, starts = (
                values[lengths[item_rows] == length] for values in (item_rows, starts)
            )
            window_ids = factorize_rows(
                codes[starts + offset] for offset in range(length)
            )
            order = np.argsort(window_ids)
            item_offsets = lengths_to_offsets(
                np.unique(window_ids, return_counts=True)[1]
            )
            matcher = WuManber(codes, starts[order[item_offsets[:-1]]], length)
            self.matchers.append(
                (
                    matcher,
                    item_offsets.astype(np.int32),
                    item_rows[order].astype(np.int32),
                )
            )

    def mark(self, texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> dict:
        """Search ``texts`` and merge the matches with their existing ``spans`` and ``item_ids``."""
        words = split_words(texts, LOWER_ALPHANUMERIC)
        codes = self._codes(words)
        doc_rows = words.owners()
        doc_offsets = words.bounds[pc.list_parent_indices(spans).to_numpy()]
        starts, ends = (
            [doc_offsets + endpoints.to_numpy()]
            for endpoints in spans.flatten().flatten()
        )
        match_rows = [pc.list_parent_indices(item_ids).to_numpy()]
        match_ids = [item_ids.flatten().cast(pa.string())]
        for matcher, item_offsets, item_rows in self.matchers:
            positions, window_ids = matcher.search(codes)
            is_same_doc = (
                doc_rows[positions] == doc_rows[positions + matcher.length - 1]
            )
            positions = positions[is_same_doc]
            window_ids = window_ids[is_same_doc]
            starts.append(positions)
            ends.append(positions + matcher.length)
            matched_docs, window_ids = np.unique(
                [doc_rows[positions], window_ids], axis=1
            )
            pair_indices, entry_indices = expand_ranges(
                item_offsets[window_ids], item_offsets[window_ids + 1]
            )
            matched_docs, matched_items = np.unique(
                [matched_docs[pair_indices], item_rows[entry_indices]], axis=1
            )
            match_rows.append(matched_docs)
            match_ids.append(self.item_ids.take(matched_items))
        hit_mask = coverage_mask(
            np.concatenate(starts), np.concatenate(ends), len(codes)
        )
        match_rows = np.concatenate(match_rows)
        return {
            "n_words": words.counts,
            "n_hit": segment_sums(hit_mask, words.bounds),
            "spans": _hits_to_spans(hit_mask, doc_rows, words.bounds),
            "item_ids": group_into_lists(
                pa.concat_arrays(match_ids).take(np.argsort(match_rows)),
                match_rows,
                len(texts),
            ),
        }

    def _codes(self, words: Words) -> np.ndarray:
        """Return each word's index in the benchmark vocabulary, or -1 if it is out of vocabulary."""
        return pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()


def _hits_to_spans(
    hit_mask: np.ndarray, doc_rows: np.ndarray, doc_offsets: np.ndarray
) -> pa.Array:
    positions = np.flatnonzero(hit_mask)
    # Gaps and islands: consecutive positions in the same document share a run id.
    run_ids = positions + doc_rows[positions] - np.arange(len(positions))
    _, first_indices, lengths = np.unique(
        run_ids, return_index=True, return_counts=True
    )
    span_doc_rows = doc_rows[positions[first_indices]]
    starts = positions[first_indices] - doc_offsets[span_doc_rows]
    spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])
    return group_into_lists(spans, span_doc_rows, len(doc_offsets) - 1)
