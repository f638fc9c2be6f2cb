"""Test that results are unchanged when tasks fail after producing output, simulating executor loss."""

from __future__ import annotations

from random import Random

import pytest
from pyspark import TaskContext

from tests.llm.corpus import sort_rows, prose
from tests.llm.test_tokens import BYTE_LEVEL, encoder
from tillsight.llm.packing import pack_documents
from tillsight.llm.simhash import near_duplicate_groups
from tillsight.llm.token_store import write_token_store
from tillsight.runtime import new_scratch_path


def stored_and_fetched(docs):
    store = write_token_store(
        docs,
        new_scratch_path(docs.sparkSession, "store"),
        encoder(BYTE_LEVEL),
        shards=4,
    )
    return store.fetch(docs)


def packed(docs):
    return pack_documents(docs, encoder(BYTE_LEVEL), 256)


@pytest.mark.parametrize(
    "operator", [stored_and_fetched, packed, near_duplicate_groups]
)
def test_task_retries_are_idempotent(table, monkeypatch, operator):
    rng = Random(1)
    originals = [prose(rng, 150) for _ in range(10)]
    docs = table(
        [(doc_id, f"{rng.choice(originals)} {prose(rng, 2)}") for doc_id in range(120)]
    )
    expected = sort_rows(operator(docs).collect())
    map_in_arrow = type(docs).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run(batches):
            yield from func(batches)
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() % 2 == 0
            ):
                raise RuntimeError("executor lost")

        return map_in_arrow(df, run, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", flaky_map_in_arrow)
    assert sort_rows(operator(docs).collect()) == expected
