"""Aligned tokens against a plain walk along both tokenizers' tokens of the whole text. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from medsafe.llm import alignment
from medsafe.llm.queries import alignment_counts


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return alignment.read_vocabularies(folder / "byte_bpe_50k.tiktoken", folder / "piece_bpe_32k.model")


def _expected(texts: dict[int, str | None], files) -> Counter:
    a = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=files.b)
    made = alignment.Aligner(files)
    found, linked = {}, Counter()
    for i, text in texts.items():
        x, y = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        sizes_x, sizes_y = [made._bytes_a[t] for t in x], [made._bytes_b[t] for t in y]
        if b"".join(sizes_x) != b"".join(sizes_y):
            x, y = [], []
        groups, own_x, own_y, rest, at_x, at_y = [], [], [], list(y), 0, 0
        for t in x:
            own_x.append(t)
            at_x += len(made._bytes_a[t])
            while at_y < at_x:
                own_y.append(rest.pop(0))
                at_y += len(made._bytes_b[own_y[-1]])
            if at_x == at_y:
                groups.append((own_x, own_y))
                own_x, own_y = [], []
        found[i] = x, y, groups
        linked.update((p[-1], q[-1]) for p, q in groups)
    most = defaultdict(int)
    for (_, q), n in linked.items():
        most[q] = max(most[q], n)
    rows = []
    for i, (x, y, groups) in found.items():
        links = [(p[-1], q[-1]) for p, q in groups]
        listed = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)
        best, total = sum(linked[k] == most[k[1]] for k in links), sum(linked[k] for k in links)
        rows.append((i, len(x), len(y), len(groups), len(links), best, total, hashlib.sha256(listed.encode()).hexdigest() if groups else ""))
    return Counter(rows)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(1)
    bits = ["the ", "Étude", " ", "  ", "\n", "\n ", " \n  ", "\t", "12345", "<|endoftext|>", "</s>", "don't ", "漢字かな", "🙂", "é", " ", "\x1c", "\x00", ".", "..."]
    made = ["", None, " ", "  a", "a ", "a  ", "\n", "one", "▁ isn't given back", *("".join(r.choices(bits, k=r.randint(1, 60))) for _ in range(150))]
    return dict(enumerate([*made, made[20], "no cut" + "ø" * 3000 + " end", "many words " * 500, "▁" + "long and not given back " * 40]))


@pytest.mark.parametrize("chunk", [7, 100, alignment.CHUNK])
def test_groups_and_links_match_whole_texts(spark, files, texts, chunk, monkeypatch):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()], "doc_id long, text string, run string, place int").repartition(4)
    got = alignment_counts(docs, files, chunk)
    assert Counter(tuple(row) for row in got.collect()) == _expected(texts, files)


def test_fragments_compose_in_any_order():
    r = random.Random(2)
    for _ in range(300):
        text = "".join(r.choices("ab \n", k=r.randint(1, 30)))
        cuts = sorted(r.choices(range(len(text) + 1), k=r.randint(0, 6)))
        line = []
        for start, end in zip([0, *cuts], [*cuts, len(text)], strict=True):
            words = alignment.words_of(text[start:end])
            line.append((words[:1] + words[1:][-1:], words[1:-1]))
        # Each entry: what is open, and the complete words between its two edges.
        while len(line) > 1:
            i = r.randrange(len(line) - 1)
            (left, inside), (right, after) = line[i], line[i + 1]
            merged, closed = alignment.composed(left, right)
            line[i : i + 2] = [(merged, inside + closed + after)]
        (edges, inside), = line
        assert [edges[0], *inside, *edges[1:]] == alignment.words_of(text)


def test_forgotten_words_are_learned_again(files, monkeypatch):
    r = random.Random(5)
    texts = [[r.choice("abcdefgh") * r.randint(1, 9) for _ in range(20)] for _ in range(40)]
    plain = alignment.Aligner(files)
    wanted = [[tuple(map(list, row[4:6])), row[:4], row[6]] for t in texts for row in plain.texts([t])]
    monkeypatch.setattr(alignment, "REMEMBERED", 25)
    small = alignment.Aligner(files)
    assert [[tuple(map(list, row[4:6])), row[:4], row[6]] for t in texts for row in small.texts([t])] == wanted


def test_repeated_ids_and_no_rows(spark, files):
    schema = "doc_id long, text string"
    rows = [(1, "some words in here"), (1, "some words in here"), (None, "other words in there")]
    got = alignment_counts(spark.createDataFrame(rows, schema), files, 8).collect()
    assert [r["doc_id"] for r in sorted(got, key=lambda r: r["doc_id"] or 0)] == [None, 1, 1]
    assert len({r["groups_sha256"] for r in got}) == 2 and all(r["n_links"] for r in got)
    assert alignment_counts(spark.createDataFrame([], schema), files).collect() == []
