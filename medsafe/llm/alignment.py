"""Where the tokens of two tokenizers end together, for whole corpora and texts of any length."""

from __future__ import annotations

import base64
import functools
import itertools
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from medsafe.llm.storage import stored
from medsafe.llm.words import frame

#: Code points of a text that one task reads at a time.
CHUNK = 1 << 15
#: Fragments merged at once when the pieces of a long text are put together.
FAN_IN = 16
#: Distinct words whose tokens a task remembers.
REMEMBERED = 200_000
#: Neither tokenizer joins what stands before and after such a space.
_CUT = regex.compile(r"(?<=\S) ")
_ODD = regex.compile(r"\s |^ ")
_RUN = "valid boolean, n_a long, n_b long, n_groups long, a array<int>, b array<int>, groups string"


#: How byte-level vocabularies split texts before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabularies(NamedTuple):
    """Contents of a rank file for ``tiktoken`` (a byte-level BPE) and of a ``sentencepiece`` model."""

    a: bytes
    b: bytes


def read_vocabularies(a: str, b: str) -> Vocabularies:
    """Read both tokenizer files on the driver; tasks receive their contents."""
    return Vocabularies(Path(a).read_bytes(), Path(b).read_bytes())


class Aligned(NamedTuple):
    """Aligned tokens of some words: counts per word, the last token pair of every group, and the groups as text."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray
    texts: list[str]


def _stretches(lengths: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Places of the chosen stretches, one after the other, in a row of stretches with these lengths."""
    starts, sizes = (np.cumsum(lengths) - lengths)[chosen], lengths[chosen]
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Aligner:
    """Encodes words (each with a space before it) by both tokenizers and remembers how their tokens align."""

    def __init__(self, vocabularies: Vocabularies) -> None:
        import sentencepiece
        import tiktoken

        ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, vocabularies.a.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.b)
        self._bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self._bytes_a[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self._bytes_b = [
            bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else b"" if self.b.is_control(i) or self.b.is_unknown(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        self._long_a, self._long_b = (np.array([len(t) for t in table]) for table in (self._bytes_a, self._bytes_b))
        self._space = self.b.piece_to_id("▁")
        self._size = max(len(self._bytes_a), len(self._bytes_b))
        self._written = [f"{i}{mark}" for mark in ",|;\n" for i in range(self._size)]
        none = np.zeros(0, np.int64)
        self._known: dict[str, int] = {}
        self._words = Aligned(none, none, none, none.astype(np.int32), none.astype(np.int32), [])
        self._valid, self._uses = none.astype(bool), none

    def _forget(self) -> None:
        """Keep only the words that were met more than once, and no more than half of what may be remembered."""
        usual = np.flatnonzero(self._uses > 1)
        usual = usual[np.argsort(-self._uses[usual], kind="stable")][: REMEMBERED // 2]
        names = list(self._known)
        links = _stretches(self._words.n_groups, usual)
        counts, pairs = (x[usual] for x in self._words[:3]), (x[links] for x in self._words[3:5])
        self._words = Aligned(*counts, *pairs, [self._words.texts[i] for i in usual])
        self._known = {names[i]: k for k, i in enumerate(usual.tolist())}
        self._valid, self._uses = self._valid[usual], self._uses[usual]

    def _learn(self, words: list[str]) -> None:
        """Encode new words and remember them; those that a tokenizer doesn't give back byte for byte count as invalid."""
        spaced = [f" {w}" for w in words]
        tokens_a = list(map(self.a.encode_ordinary, spaced))
        tokens_b = [ids or [self._space] for ids in self.b.encode(words, num_threads=1)]
        valid = np.ones(len(words), bool)
        for table, tokens in ((self._bytes_a, tokens_a), (self._bytes_b, tokens_b)):
            valid &= [b"".join([table[i] for i in ids]) == w.encode() for ids, w in zip(tokens, spaced, strict=True)]
        if not valid.all():
            tokens_a, tokens_b = ([t if ok else [] for t, ok in zip(tokens, valid, strict=True)] for tokens in (tokens_a, tokens_b))
        made = self.align(tokens_a, tokens_b)
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words)), strict=True))
        self._words = Aligned(*(np.concatenate(pair) for pair in zip(self._words[:5], made[:5], strict=True)), self._words.texts + made.texts)
        self._valid = np.concatenate([self._valid, valid])
        self._uses = np.concatenate([self._uses, np.zeros(len(words), np.int64)])

    def align(self, tokens_a: Sequence[Sequence[int]], tokens_b: Sequence[Sequence[int]]) -> Aligned:
        """Cut both token lists of each word wherever tokens of both end at the same byte."""
        counts_a, counts_b = (np.fromiter(map(len, tokens), np.int64, len(tokens)) for tokens in (tokens_a, tokens_b))
        a, b = (np.fromiter(itertools.chain.from_iterable(tokens), np.int64) for tokens in (tokens_a, tokens_b))
        ends_a, ends_b = np.cumsum(self._long_a[a]), np.cumsum(self._long_b[b])
        closes_a, closes_b = np.isin(ends_a, ends_b), np.isin(ends_b, ends_a)
        last_a, last_b = np.flatnonzero(closes_a), np.flatnonzero(closes_b)
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        word_ends = np.zeros(len(b), bool)
        word_ends[np.cumsum(counts_b)[counts_b > 0] - 1] = True
        line = np.empty(len(a) + len(b), np.int64)
        line[np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]] = a + self._size * closes_a
        line[np.arange(len(b)) + (last_a + 1)[group_b]] = b + self._size * (2 * closes_b + word_ends)
        written = iter("".join([self._written[i] for i in line.tolist()]).split("\n"))
        groups = np.concatenate([[0], np.cumsum(closes_b)])[np.concatenate([[0], np.cumsum(counts_b)])]
        texts = [next(written) if n else "" for n in counts_b.tolist()]
        return Aligned(counts_a, counts_b, np.diff(groups), a[last_a].astype(np.int32), b[last_b].astype(np.int32), texts)

    def texts(self, texts: Sequence[Sequence[str]]) -> list[tuple]:
        """A row of type ``_RUN`` for each text, given as its words."""
        words = [w for t in texts for w in t]
        new = set(words).difference(self._known)
        if len(new) + len(self._known) > REMEMBERED:
            self._forget()
            new = set(words).difference(self._known)
        if new:
            self._learn(list(new))
        at = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        sums = [np.concatenate([[0], np.cumsum(x[at])])[bounds] for x in (self._words.n_a, self._words.n_b, self._words.n_groups, ~self._valid)]
        self._uses += np.bincount(at, minlength=len(self._uses))
        linked = _stretches(self._words.n_groups, at)
        a, b = self._words.last_a[linked], self._words.last_b[linked]
        rows = []
        for i, (n_a, n_b, n_groups, broken) in enumerate(zip(*(np.diff(s).tolist() for s in sums), strict=True)):
            if broken or not texts[i]:
                rows.append((not broken, 0, 0, 0, a[:0], b[:0], ""))
                continue
            links = slice(sums[2][i], sums[2][i + 1])
            text = ";".join([self._words.texts[k] for k in at[bounds[i] : bounds[i + 1]].tolist()])
            rows.append((True, n_a, n_b, n_groups, a[links], b[links], text))
        return rows


def words_of(text: str) -> list[str]:
    """The text cut at spaces that tokens of neither tokenizer cross."""
    return _CUT.split(text) if _ODD.search(text) else text.split(" ")


def composed(left: list[str], right: list[str]) -> tuple[list[str], list[str]]:
    """Join two neighbouring fragments of a text, and return the words that are complete now.

    A fragment is what is still open of a stretch of text: ``[start, end]``, the incomplete words
    at its edges, or ``[all]`` if it has no cut. It doesn't matter in which order neighbours are joined.
    """
    line = [*left[:-1], *words_of(left[-1] + right[0]), *right[1:]]
    return ([line[0], line[-1]] if len(line) > 1 else line), line[1:-1]


def aligned_runs(docs: DataFrame, vocabularies: Vocabularies, chunk: int = CHUNK) -> DataFrame:
    """Tokens of every text (``doc_id, text``) by both tokenizers, cut into groups wherever tokens of both end together.

    One row per text, or several for a text longer than ``chunk``: ``doc_id``, ``text_id`` (null unless there
    may be several rows), ``place`` (their order), ``valid`` (both tokenizers give the text back, after a
    space), ``n_a, n_b, n_groups``, ``a`` and ``b`` (the last token of either tokenizer in each group) and
    ``groups`` (``a1,a2|b1;a3|b2,b3``). A text is valid if all its rows are. Null and empty texts are valid
    and have no tokens. Repeated rows stay apart, and further columns are ignored.

    Long texts are cut into chunks, which separate tasks encode. What is incomplete at the edges of the
    chunks is merged in a tree, with ``FAN_IN`` neighbours to a task, and encoded once it is complete.
    """
    size = F.coalesce(F.length("text"), F.lit(0))
    closed = [F.lit(False).alias("open_start"), F.lit(False).alias("open_end")]
    none = F.lit(None).cast("long")
    short = docs.where(size <= chunk).select("doc_id", none.alias("text_id"), F.lit(0).cast("long").alias("place"), F.expr("nullif(text, '')").alias("run"), *closed)

    chunks = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((size - 1) / chunk))).alias("k")
    pieces = docs.where(size > chunk).withColumn("text_id", F.monotonically_increasing_id()).select("doc_id", "text_id", "text", chunks)
    pieces = stored(pieces.select("doc_id", "text_id", "k", F.expr(f"substring(text, int(k * {chunk} + 1), {chunk})").alias("run")), "text_chunks")
    pieces = pieces.repartition("text_id", "k")
    # Both edges of a chunk stay open until its neighbours are known.
    insides = pieces.select("doc_id", "text_id", (2 * F.col("k") + 1).alias("place"), "run", F.lit(True).alias("open_start"), F.lit(True).alias("open_end"))

    fragments, complete, width = pieces.select("text_id", "k", _edges("run").alias("open")), [], 1
    count = pieces.agg(F.max("k")).first()[0] or 0
    while count > 0:
        groups = fragments.withColumn("above", F.floor(F.col("k") / FAN_IN)).groupBy("text_id", "above")
        merged = stored(groups.applyInPandas(_merge(2 * width), "text_id long, k long, open array<string>, place long, run string"), "text_fragments")
        complete.append(merged.where("run is not null").select("text_id", "place", "run"))
        fragments = merged.where("run is null").select("text_id", "k", "open")
        width, count = width * FAN_IN, count // FAN_IN
    edges = fragments.select("text_id", F.posexplode("open").alias("edge", "run"))
    edges = edges.select("text_id", F.when(F.col("edge") == 0, F.lit(-1)).otherwise(F.lit(2**62)).cast("long").alias("place"), "run")
    texts = pieces.where("k = 0").select("doc_id", "text_id")
    between = functools.reduce(DataFrame.unionByName, complete, edges).join(texts, "text_id").select("doc_id", "text_id", "place", "run", *closed)

    runs = short.unionByName(insides).unionByName(between)
    sent = docs.sparkSession.sparkContext.broadcast(vocabularies)
    schema = f"doc_id {runs.schema['doc_id'].dataType.simpleString()}, text_id long, place long, {_RUN}"
    return runs.mapInArrow(_encode(sent), schema)


@F.pandas_udf(ArrayType(StringType()))
def _edges(texts: pd.Series) -> pd.Series:
    parts = texts.map(words_of)
    return parts.map(lambda p: [p[0], p[-1]] if len(p) > 1 else p)


def _merge(step: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("k")
        key, above = int(group["text_id"].iloc[0]), int(group["above"].iloc[0])
        line, rows = list(group["open"].iloc[0]), []
        for k, fragment in zip(group["k"].iloc[1:], group["open"].iloc[1:], strict=True):
            line, words = composed(line, list(fragment))
            if words:
                rows.append((key, above, None, int(k) * step, " ".join(words)))
        return frame([*rows, (key, above, line, None, None)], ["text_id", "k", "open", "place", "run"])

    return merge


def _encode(vocabularies) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabularies.value)  # its words are forgotten with the task
        for batch in batches:
            first = size = 0
            lengths = pc.fill_null(pc.utf8_length(batch["run"]), 0).to_pylist()
            for i, n in enumerate(lengths):
                size += n
                if size >= 8 * CHUNK or i == len(lengths) - 1:
                    yield _encoded(aligner, batch.slice(first, i + 1 - first))
                    first, size = i + 1, 0

    return encode


def _encoded(aligner: Aligner, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = []
    for text, open_start, open_end in zip(*(batch[c].to_pylist() for c in ("run", "open_start", "open_end")), strict=True):
        parts = [] if text is None else words_of(text)
        words.append(parts[int(open_start) : len(parts) - int(open_end)])
    found = list(zip(*aligner.texts(words), strict=True))
    types = [pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.string()]
    names = ["doc_id", "text_id", "place", *(f.split()[0] for f in _RUN.split(", "))]
    return pa.RecordBatch.from_arrays([*(batch[c] for c in names[:3]), *(pa.array(f, t) for f, t in zip(found, types, strict=True))], names=names)


def link_counts(runs: DataFrame) -> DataFrame:
    """How often each pair of last tokens ends together (``a, b, n``), and whether no pair with the same ``b`` does so more often (``best``)."""
    pairs = runs.select(F.explode(F.arrays_zip("a", "b")).alias("p")).groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("n"))
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return pairs.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def with_link_counts(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the runs: links that are the most frequent of their ``b``, and the sum of all links' counts.

    The counts are sent to every task. Their number has a bound that doesn't depend on the corpus: of two tokens that end
    together, the longer one ends with the shorter one, so there are no more pairs than bytes in both vocabularies
    (twice as many for the few pieces that stand for single bytes).
    """
    table = counts.toPandas()
    size = int(table["b"].max()) + 1 if len(table) else 1
    table = table.assign(key=table["a"].astype("int64") * size + table["b"]).sort_values("key")
    sent = runs.sparkSession.sparkContext.broadcast((size, *(table[c].to_numpy() for c in ("key", "n", "best"))))
    schema = StructType([*runs.schema.fields, StructField("n_best", LongType()), StructField("count_sum", LongType())])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, keys, n, best = sent.value
        for batch in batches:
            a, b = batch["a"], batch["b"]
            bounds = a.offsets.to_numpy() - a.offsets[0].as_py()
            at = np.searchsorted(keys, a.flatten().to_numpy().astype(np.int64) * size + b.flatten().to_numpy())
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[bounds]) for x in (best, n)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, sums)], names=schema.names)

    return runs.mapInArrow(look_up, schema)
