"""Token counts against the tokenizer library itself. All texts are made up."""

from __future__ import annotations

import os
import random
import sys
import unicodedata

import pytest
import tokenizers

from medsafe.llm import token_counts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _library(path):
    made = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(made.encode(text, add_special_tokens=False).ids) if text else 0


def test_every_character_counts_as_in_the_library(path):
    count, library = token_counts.Counter(token_counts.counting_table(path)), _library(path)
    letters = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) != "Cs"]
    r = random.Random(0)
    common = [c for c in letters if ord(c) < 0x3000]
    for stock in (letters, common):
        r.shuffle(stock)
        for i in range(0, min(len(stock), 150_000), 50):
            text = "aΣ " + "x".join(stock[i : i + 50]) + " Σ"
            assert count(text) == library(text)


def test_texts_count_as_in_the_library(spark, path, monkeypatch):
    r = random.Random(1)
    bits = ["The ", "don't", "'S", " ", "\n", "\t\t", "12345", "<|endoftext|>", "<|startoftext|>", "<|endof", "é", "é", " ́", "İ", "ΑΣ", "漢字", "🙂", "\x1c", " ", "\x85", "..."]
    texts = [None, "", " ", "word", "word", *("".join(r.choices(bits, k=r.randint(1, 50))) for _ in range(400)), "long " * 100_000, "l" * 100_000]
    monkeypatch.setattr(token_counts, "REMEMBERED", 40)
    count, library = token_counts.Counter(token_counts.counting_table(path)), _library(path)
    wanted = [library(t) for t in texts]
    assert [count(t) if t else 0 for t in texts] == wanted
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    got = docs.select("n", token_counts.token_counter(token_counts.counting_table(path))("text").alias("c"))
    assert dict(got.collect()) == dict(enumerate(wanted))
    assert got.where("n < 0").collect() == []


def test_whole_words_are_single_tokens_and_others_are_not_all_missed(path):
    table, library = token_counts.counting_table(path), _library(path)
    assert {"the", "."} <= table.whole
    plain = [w for w in table.whole if w.isascii() and w.isalpha()]
    assert len(plain) > 10_000 and all(library(w) == 1 for w in plain)


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError, match="white space"):
        token_counts.counting_table(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
