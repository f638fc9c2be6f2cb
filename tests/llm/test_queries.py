"""Test the built-in corpus queries on the sample tables against reference SQL, labels and tokenizer output."""

from __future__ import annotations

import html
import re
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import sort_rows
from tests.llm.test_simhash import expected_groups
from tillsight.llm import queries
from tillsight.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def sql(corpus_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels", "pages"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        yield connection.sql


def encoded(sql, tokenizer_name, end_id):
    doc_ids, texts = zip(
        *sql("SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1").fetchall(),
        strict=True,
    )
    encodings = Tokenizer.from_file(tokenizer_file(tokenizer_name)).encode_batch(
        texts, add_special_tokens=False
    )
    return {
        key: np.array([*encoding.ids, end_id], "<u4")
        for key, encoding in zip(doc_ids, encodings, strict=True)
    }


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
        (queries.quality_rule_verdicts, queries.BASE_RULE_COUNTS_SQL),
    ],
    ids=["contamination", "base_rules"],
)
def test_query_matches_reference_sql(spark, corpus_dir, sql, query, statement):
    expected = sql(statement)
    assert sort_rows(
        query(spark, corpus_dir).select(*expected.columns).collect()
    ) == sort_rows(expected.fetchall())


@pytest.mark.parametrize(
    "query, label, fold, folds, least_f1",
    [
        (queries.quality_scores, "quality", 0, 5, 0.98),
        (queries.toxicity_scores, "toxic", 1, 3, 0.8),
    ],
)
def test_classifier_meets_min_f1_on_held_out_fold(
    spark, corpus_dir, sql, query, label, fold, folds, least_f1
):
    labels = dict(sql(f"SELECT doc_id, {label} FROM labels").fetchall())
    rows = query(spark, corpus_dir).collect()
    assert (
        sorted((row.doc_id,) for row in rows)
        == sql("SELECT doc_id FROM documents ORDER BY 1").fetchall()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    pairs = np.array(
        [
            (row.predicted, labels[row.doc_id])
            for row in rows
            if row.held_out and row.doc_id in labels
        ]
    )
    assert 2 * pairs.all(1).sum() / pairs.sum() >= least_f1


def test_packed_piece_checksums_match_token_ids(spark, corpus_dir, sql):
    ids = encoded(sql, "word_bpe_49k.json", 2)
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    total = sum(map(len, ids.values()))
    assert (
        sum(row.length for row in pieces) == total
        and max(row.sequence_id for row in pieces) == (total - 1) // 4096
    )


def test_tokens_are_stored_in_key_order(spark, corpus_dir, sql):
    tokens = encoded(sql, "byte_bpe_50k.json", 0)
    starts = accumulate(map(len, tokens.values()), initial=0)
    expected = [
        (key, start, len(ids), zlib.crc32(ids))
        for (key, ids), start in zip(tokens.items(), starts, strict=False)
    ]
    assert sort_rows(queries.stored_tokens(spark, corpus_dir).collect()) == sort_rows(
        expected
    )


def test_simhash_groups_match_brute_force(spark, corpus_dir, sql):
    groups = expected_groups(sql("SELECT doc_id, text FROM documents").fetchall())
    expected = (
        (doc_id, f"{fingerprint % 2**64:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in groups
    )
    assert sort_rows(queries.simhash_groups(spark, corpus_dir).collect()) == sort_rows(
        expected
    )


def test_page_texts_match_article_elements(spark, corpus_dir, sql):
    def parse_article(page):
        blocks = re.split(
            "<[^>]*>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page_id: parse_article(page)
        for page_id, page in sql("SELECT page_id, html FROM pages").fetchall()
    }
    rows = queries.page_texts(spark, corpus_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected and all(
        row.n_chars == len(row.text) for row in rows
    )


def test_every_document_is_assigned_a_shard(spark, corpus_dir, sql):
    sizes = dict(
        queries.sharded_documents(spark, corpus_dir).groupBy("shard").count().collect()
    )
    assert (
        len(sizes) == queries.NUM_SHARDS
        and [(sum(sizes.values()),)] == sql("SELECT count(*) FROM documents").fetchall()
    )
