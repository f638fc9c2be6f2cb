"""From raw documents to packed training sequences, in five stages.

Every stage is a function of ``(spark, docs, sf_dir)``: ``docs`` is the output of the previous stage, and
``sf_dir`` is the data directory holding the labelled documents for classifier training and the benchmark
for decontamination. The first four stages only filter ``docs``, preserving its schema and values.

Null text is treated as empty. Filtering depends only on ``text``, except that deduplication keeps the
lowest ``doc_id`` in each near-duplicate group. Duplicate rows pass or fail the earlier filters together,
and deduplication then keeps one of them. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import queries
from tillsight.llm.decontamination import find_contamination
from tillsight.llm.simhash import drop_near_duplicates
from tillsight.runtime import new_scratch_path
from tillsight.session import session_builder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score is at or above the threshold."""
    scored_df = queries.quality_model(spark, sf_dir).transform(
        _wrap_rows_in_struct(docs)
    )
    return scored_df.where(F.col("score") >= queries.QUALITY_THRESHOLD).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the k-nearest-neighbour classifier scores as toxic."""
    scored_df = queries.toxicity_model(spark, sf_dir).transform(
        _wrap_rows_in_struct(docs)
    )
    return scored_df.where(F.col("score") < queries.TOXICITY_THRESHOLD).select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with less than 5% benchmark overlap."""
    flagged_df = find_contamination(
        _wrap_rows_in_struct(docs),
        queries.read_corpus_table(spark, sf_dir, "benchmark"),
    )
    return flagged_df.where("NOT contaminated").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into sequences in Hilbert curve order."""
    return queries.packed_corpus(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each result is written as Parquet to ``<output_dir>/<stage name>`` and read back. Defaults to a shared scratch path.
    """
    base_path = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{base_path}/{stage_name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{base_path}/{stage_name}")
    return docs


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside ``text``, so that result columns cannot overwrite input columns."""
    return docs.select(F.struct("*").alias("row"), "text")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    args = parser.parse_args()
    run_pipeline(
        session_builder("corpus pipeline").getOrCreate(), args.data_dir, args.output
    )


if __name__ == "__main__":
    main()
