"""Integration tests for the corpus pipeline stages on the sample corpus and edge-case rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import sort_rows
from tillsight.llm.decontamination import find_contamination
from tillsight.llm.queries import read_corpus_table
from tillsight.llm.simhash import near_duplicate_groups


def test_output_is_filtered_deduplicated_and_retains_most_good_documents(
    spark, corpus_dir
):
    docs, labels, benchmark = (
        read_corpus_table(spark, corpus_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    chunks_df = corpus_pipeline.run_pipeline(spark, corpus_dir)
    assert (
        chunks_df.groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("n"))
        .where("n <> doc_tokens")
        .isEmpty()
    )
    packed_df = docs.join(chunks_df, "doc_id", "semi")
    assert near_duplicate_groups(packed_df).where("doc_id <> component_id").isEmpty()
    assert find_contamination(packed_df, benchmark).where("contaminated").isEmpty()

    def retention_rate(condition):
        texts_df = (
            docs.join(labels.where(condition), "doc_id").select("text").distinct()
        )
        return texts_df.join(packed_df, "text", "semi").count() / texts_df.count()

    assert retention_rate("quality = 0") < 0.05 and retention_rate("toxic = 1") < 0.4
    assert retention_rate("quality = 1 AND toxic = 0") > 0.9


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filter_stage_preserves_schema_and_values_and_handles_empty_input(
    spark, corpus_dir, odd_docs, name, stage
):
    filtered_df = stage(spark, odd_docs, corpus_dir)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert (
        set()
        < set(sort_rows(filtered_df.collect()))
        <= set(sort_rows(odd_docs.collect()))
    )
    assert stage(spark, odd_docs.limit(0), corpus_dir).collect() == []


def test_packing_includes_every_edge_case_row(spark, corpus_dir, odd_docs):
    assert (
        corpus_pipeline.pack(spark, odd_docs, corpus_dir).where("start = 0").count()
        == odd_docs.count()
    )
    assert corpus_pipeline.pack(spark, odd_docs.limit(0), corpus_dir).collect() == []
