"""Predefined corpus queries, each a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each as ``<name>.parquet``. The ``*_SQL`` constants
are independent DuckDB reference implementations that the tests compare query results against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.decontamination import find_contamination
from tillsight.llm.examples import in_fold
from tillsight.llm.html_extraction import (
    extract_main_text,
    fit_block_tree,
    label_blocks,
)
from tillsight.llm.packing import pack_documents
from tillsight.llm.quality_classifier import QualityModel, fit_quality_model
from tillsight.llm.quality_rules import apply_quality_rules, fit_references
from tillsight.llm.sharding import assign_shards, shard_names
from tillsight.llm.simhash import near_duplicate_groups
from tillsight.llm.starter_pages import generate_starter_pages
from tillsight.llm.token_store import write_token_store
from tillsight.llm.tokens import Encoder, tokenizer_file
from tillsight.llm.toxicity import ToxicityModel, fit_toxicity_model
from tillsight.runtime import new_scratch_path

# Each classifier holds out one fold of the labels for evaluation, given as (fold index, number of folds).
QUALITY_HELD_OUT, QUALITY_THRESHOLD = (0, 5), 0.3
TOXICITY_HELD_OUT = (1, 3)
TOXICITY_THRESHOLD = 0.7
NUM_SHARDS = 64


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding its held-out fold."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").where(
        ~in_fold(*QUALITY_HELD_OUT)
    )
    return fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels_df
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding its held-out fold."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").where(
        ~in_fold(*TOXICITY_HELD_OUT)
    )
    return fit_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels_df
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold."""
    scored_df = quality_model(spark, data_dir).transform(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored_df.select(*_prediction_columns(QUALITY_HELD_OUT, QUALITY_THRESHOLD))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and supporting examples."""
    scored_df = toxicity_model(spark, data_dir).transform(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored_df.select(
        *_prediction_columns(TOXICITY_HELD_OUT, TOXICITY_THRESHOLD), "evidence"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    docs, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM words WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM words JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.first, doc.first + doc.size)) AS word
    FROM windows doc JOIN windows item ON item.phrase = doc.phrase AND item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM words LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""


def packed_corpus(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences and return each piece with its ``ids`` and their checksum."""
    pieces_df = pack_documents(
        docs, Encoder(tokenizer_file("word_bpe_49k.json"), end_id=2)
    )
    layout_cols = "doc_tokens", "sequence_id", "offset", "curve_key"
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *layout_cols,
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed position of each document piece, with a checksum instead of its token ids."""
    return packed_corpus(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language references on this corpus and return each document's statistics, distances and pass flag."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return apply_quality_rules(docs, fit_references(docs)).drop("text", "lang")


BASE_RULE_COUNTS_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS first,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM docs
), repeated AS (
    SELECT doc_id, first FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT first + step) AS total FROM repeated, range(3) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(total, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
"""


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with their assigned slot and shard."""
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), shard_names(NUM_SHARDS)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a decision tree trained on the starter pages."""
    tree = fit_block_tree(label_blocks(generate_starter_pages(spark)))
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"), tree)
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back via its index, and return their locations and checksums."""
    encoder = Encoder(tokenizer_file("byte_bpe_50k.json"), end_id=0)
    store = write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "tokens"),
        encoder,
    )
    return store.fetch(store.keys()).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum document id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _prediction_columns(
    held_out: tuple[int, int], threshold: float
) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        in_fold(*held_out).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
