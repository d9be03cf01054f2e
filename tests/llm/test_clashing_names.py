"""Operators that keep their input's columns, on tables whose columns have the names of their own helpers."""

from __future__ import annotations

import numpy as np
import pytest

from medsafe.llm import mixing, similarity, words

TEXT = "one of several words that are made up for this test and say nothing at all"


@pytest.fixture(scope="module")
def docs(spark):
    names = ["blocks", "passes", "place", "kept_key", "text_hash", "order_key", "tokens"]
    rows = [(i, TEXT if i < 3 else None if i == 3 else f"{TEXT} {i} " * i, "s", *[str(i)] * len(names)) for i in range(9)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "source string", *(f"{n} string" for n in names)]))


def test_copies_and_mix(docs):
    kept = similarity.without_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {0, *range(3, 9)}
    mixed = mixing.mixed_sources(docs)
    assert mixed.columns == [*docs.columns, "pass", "block", "place_"]
    assert {r["doc_id"] for r in mixed.collect()} == set(range(9))
    empty = mixing.mixed_sources(docs.where("doc_id < 0"))
    assert empty.schema.fieldNames() == mixed.schema.fieldNames()
    assert [f.dataType for f in empty.schema] == [f.dataType for f in mixed.schema]


def test_hashes_do_not_depend_on_place_or_buffer(monkeypatch):
    classes = words.byte_classes(words.SPACES, lower=False)
    filler = b"x" * (words.BUFFER_BYTES - 5)
    found = words.hashed_words([b"a\x00b plain", filler + b" a\x00b plain " + filler + b" plain"], classes)
    h = found.hashes
    assert found.offsets.tolist() == [0, 2, 7]
    assert h[0] == h[3] and h[1] == h[4] == h[6] and h[2] == h[5] and len(np.unique(h)) == 3
