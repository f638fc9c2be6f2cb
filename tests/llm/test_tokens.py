"""Test token encoding, packing and storage using the reference tokenizer and round trips."""

from __future__ import annotations

from collections import defaultdict
from functools import cache
from itertools import accumulate, pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import sort_rows, edge_case_rows, prose
from tillsight.llm import tokens
from tillsight.llm.hilbert import hilbert_keys
from tillsight.llm.packing import assemble_sequences, pack_documents
from tillsight.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from tillsight.llm.token_store import TokenStore, write_token_store
from tillsight.llm.tokens import Encoder, tokenizer_file

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *" .,'\n\tsaZé7ΣJİ漢😀-  \u00a0\u2003\u3000\u0085\u030c\x1c",
    "<|endoftext|>",
]


@cache
def encoder(name):
    return Encoder(tokenizer_file(name), end_id=2)


@cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def plain_ids(name, text):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]


def unpack_ids(buffer, dtype="<u4"):
    return np.frombuffer(buffer, dtype).tolist()


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
    )
)
def test_wordwise_encoding_matches_tokenizer(name, texts):
    assert encoder(name).wordwise
    encoded = encoder(name).encode(pa.array(texts)).to_pylist()
    assert [unpack_ids(ids, "<u2") for ids in encoded] == [
        plain_ids(name, text) for text in texts
    ]


def test_fallback_encoding_with_uint32_ids_plain_specials_and_full_cache(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 0)
    reference = Tokenizer.from_file(tokenizer_file(BYTE_LEVEL))
    reference.pre_tokenizer, reference.encode_special_tokens = (
        pre_tokenizers.ByteLevel(add_prefix_space=True),
        True,
    )
    reference.save(str(tmp_path / "other.json"))
    uint32_encoder = Encoder(
        tokenizer_file("other.json", str(tmp_path)), end_id=70_000, plain_specials=True
    )
    text = "one, two.<|endoftext|>"
    assert not uint32_encoder.wordwise
    assert unpack_ids(uint32_encoder.encode(pa.array([text]))[0].as_py()) == [
        *reference.encode(text).ids,
        70_000,
    ]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_packing_edge_case_rows_includes_each_token_exactly_once(odd_docs):
    pieces_df = pack_documents(
        odd_docs, encoder(WORD_LEVEL), sequence_length=1000
    ).cache()
    rows = sorted(pieces_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    assert [row.sequence_id * 1000 + row.offset for row in rows] == [
        0,
        *accumulate(row.length for row in rows[:-1]),
    ]
    assert all(row.offset + row.length <= 1000 for row in rows)
    assert all(
        previous.curve_key <= current.curve_key for previous, current in pairwise(rows)
    )
    documents = []
    for row in rows:
        if row.start == 0:
            documents.append((row.doc_id, row.doc_tokens, []))
        assert row.start == len(documents[-1][2])
        documents[-1][2].extend(unpack_ids(row.ids))
    expected = [
        (doc_id, plain_ids(WORD_LEVEL, text)) for doc_id, text in edge_case_rows()
    ]
    assert sort_rows(documents) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )

    sequences = (
        assemble_sequences(pieces_df, pad_id=7, sequence_length=1000)
        .orderBy("sequence_id")
        .collect()
    )
    token_stream = [token for _, _, ids in documents for token in ids]
    assert unpack_ids(b"".join(row.ids for row in sequences)) == token_stream + [7] * (
        -len(token_stream) % 1000
    )
    pieces_df.unpersist()


def test_packing_colocates_similar_documents_regardless_of_partitioning(table):
    rng = Random(1)
    topics = [["cat", "dog", "fox"], ["one", "two", "six"], ["red", "blue", "green"]]
    docs = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 3], k=200)))
        for doc_id in range(90)
    ]
    packed = pack_documents(table(docs), encoder(WORD_LEVEL), 512).collect()
    topic_order = [
        row.doc_id % 3
        for row in sorted(packed, key=lambda row: (row.sequence_id, row.offset))
    ]
    assert sum(a != b for a, b in pairwise(topic_order)) <= 12
    assert sort_rows(
        pack_documents(
            table(docs[::-1]).coalesce(1), encoder(WORD_LEVEL), 512
        ).collect()
    ) == sort_rows(packed)


def test_power_of_two_length_is_not_padded_and_empty_input_returns_no_rows(table):
    pieces_df = pack_documents(table([(1, "cat dog fox")]), encoder(WORD_LEVEL))
    assert len(unpack_ids(assemble_sequences(pieces_df, pad_id=0).first().ids)) == 4
    assert pack_documents(table([]), encoder(WORD_LEVEL)).collect() == []


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100, 30_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.arange(size) * 2**40 - 5
    pilots = find_pilots(keys)
    assert sorted(
        compute_slots(keys, pilots[compute_buckets(keys, size)], size)
    ) == list(range(size))
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.append(keys, keys[0]))


def test_store_writes_raw_ids_in_key_order_and_fetches_only_existing_keys(
    spark, table, tmp_path, set_limits
):
    set_limits(group_rows=20)
    rng, store_dir = Random(2), tmp_path / "a store"
    texts = {
        key: prose(rng, rng.randint(0, 40))
        for key in rng.sample(range(-1000, 1000), 300)
    }
    write_token_store(
        table(texts.items()), str(store_dir), encoder(BYTE_LEVEL), shards=4
    )
    expected = {key: plain_ids(BYTE_LEVEL, texts[key]) for key in sorted(texts)}
    shards = sorted((store_dir / "shards").iterdir())
    assert len(shards) == 4
    assert unpack_ids(b"".join(shard.read_bytes() for shard in shards), "<u2") == sum(
        expected.values(), []
    )

    store = TokenStore(spark, str(store_dir))
    starts = dict(
        zip(expected, accumulate(map(len, expected.values()), initial=0), strict=False)
    )
    fetched = store.fetch(spark.range(-1200, 1200, 2), "id").collect()
    actual = {
        row.doc_id: (row.start, row.n_tokens, unpack_ids(row.ids)) for row in fetched
    }
    assert actual == {
        key: (starts[key], len(ids), ids)
        for key, ids in expected.items()
        if key % 2 == 0
    }
    point_lookups = {key: store.reader.get(key) for key in range(-1000, 1000)}
    assert {
        key: ids.tolist() for key, ids in point_lookups.items() if ids is not None
    } == expected
    with pytest.raises(FileExistsError):
        write_token_store(table([]), str(store_dir), encoder(BYTE_LEVEL))


def test_store_preserves_edge_case_rows_and_fetches_first_row_per_key(
    odd_docs, tmp_path
):
    store = write_token_store(odd_docs, str(tmp_path / "store"), encoder(BYTE_LEVEL))
    rows = store.scan().collect()
    expected = (
        (doc_id, plain_ids(BYTE_LEVEL, text)) for doc_id, text in edge_case_rows()
    )
    assert sort_rows((row.doc_id, unpack_ids(row.ids)) for row in rows) == sort_rows(
        expected
    )
    starts = defaultdict(list)
    for row in rows:
        starts[row.doc_id].append(row.start)
    assert min(starts.pop(None)) == 0
    fetched = store.fetch(store.keys()).select("doc_id", "start").collect()
    assert sort_rows(fetched) == sort_rows(
        (key, min(values)) for key, values in starts.items()
    )


def test_empty_store_is_readable_and_incomplete_store_raises(spark, table, tmp_path):
    store = write_token_store(table([]), str(tmp_path / "store"), encoder(BYTE_LEVEL))
    assert (
        store.scan().isEmpty()
        and store.fetch(spark.range(5), "id").isEmpty()
        and store.reader.get(1) is None
    )
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, str(tmp_path))
