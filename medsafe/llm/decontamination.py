"""Finding and removing benchmark passages in training texts.

Every batch of texts is one shard with an FM-index of its own. A benchmark item is cut
into windows of ten words (a shorter item is one window); backward search finds all
windows at once, and overlapping occurrences merge into spans. Only runs of words that
the benchmark uses, at least as long as its shortest window, can hold an occurrence, so
only those enter the index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from medsafe.llm import words as W
from medsafe.llm.fm_index import FMIndex

WINDOW = 10
#: Phrases go to every task; a benchmark beyond this size must be given in parts.
MAX_BENCHMARK_BYTES = 256 << 20

_CLASSES = W.byte_classes(W.NON_ALPHANUMERIC, lower=True)


class Phrases(NamedTuple):
    """``windows[m]``: (a row of word numbers for each window of m words, the item of each)."""

    vocabulary: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray]]
    items: list[str | None]


def phrases_of(benchmark: DataFrame, key: str = "item_id", text: str = "text") -> Phrases:
    """All windows of the benchmark; items without words have none."""
    rows = benchmark.select(F.col(key).cast("string").alias("item"), F.col(text).cast("binary").alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes; split it into parts of at most {MAX_BENCHMARK_BYTES}")
    items = rows.collect()
    found = W.hashed_words([bytes(r["text"]) for r in items], _CLASSES)
    vocabulary, numbers = np.unique(found.hashes, return_inverse=True)
    by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
    for i in range(len(items)):
        own = numbers[found.offsets[i] : found.offsets[i + 1]] + 1
        if m := min(WINDOW, len(own)):
            by_length.setdefault(m, []).extend((w, i) for w in np.lib.stride_tricks.sliding_window_view(own, m))
    windows = {m: (np.array([w for w, _ in ws]), np.array([i for _, i in ws])) for m, ws in by_length.items()}
    return Phrases(vocabulary, windows, [r["item"] for r in items])


def _known_runs(numbers: np.ndarray, owners: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and word places of all long enough runs of known words, with a 0 after each run."""
    known = numbers > 0
    new = np.ones(len(numbers), bool)
    new[1:] = ~known[1:] | ~known[:-1] | (owners[1:] != owners[:-1])
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(numbers)))
    use = known[starts] & (lengths >= least)
    starts, lengths = starts[use], lengths[use]
    begins = np.cumsum(lengths + 1) - lengths - 1
    places = np.arange(int((lengths + 1).sum())) + np.repeat(starts - begins, lengths + 1)
    symbols = np.append(numbers, 0)[places]
    symbols[begins + lengths] = 0
    return symbols, places


def occurrences(found: W.Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in an occurrence, and the distinct (text, item) pairs."""
    hit = np.zeros(len(found.hashes) + 1, np.int64)
    pairs = [np.zeros((0, 2), np.int64)]
    if len(phrases.vocabulary) and len(found.hashes):
        at = np.minimum(np.searchsorted(phrases.vocabulary, found.hashes), len(phrases.vocabulary) - 1)
        numbers = np.where(phrases.vocabulary[at] == found.hashes, at + 1, 0)
        owners = found.owners()
        symbols, places = _known_runs(numbers, owners, min(phrases.windows))
        if len(symbols):
            index = FMIndex(symbols)
            for m, (windows, items) in phrases.windows.items():
                lo, hi = index.search(windows)
                counts = hi - lo
                which = np.repeat(np.arange(len(windows)), counts)
                rows = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(lo, counts)
                first = places[index.locate(rows)]
                np.add.at(hit, first, 1)
                np.add.at(hit, first + m, -1)
                pairs.append(np.stack([owners[first], items[which]], axis=1))
    return np.cumsum(hit)[:-1] > 0, np.unique(np.concatenate(pairs), axis=0)


RESULT = (
    StructType().add("n_words", "long").add("n_hit", "long").add("items", ArrayType(StringType())).add("cleaned", "string")
)


def passage_finder(phrases: Phrases, clean: bool) -> Callable[[Column], Column]:
    """A column function on UTF-8 bytes: words, words hit, items found and, if ``clean``, the text without its spans."""

    @F.pandas_udf(RESULT)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, out = list(batch), []
            for a, b in W.buffered(texts):
                found = W.hashed_words(texts[a:b], _CLASSES)
                hit, pairs = occurrences(found, phrases)
                cuts = np.searchsorted(pairs[:, 0], np.arange(b - a + 1))
                for i in range(b - a):
                    lo, hi = found.offsets[i], found.offsets[i + 1]
                    own = hit[lo:hi]
                    names = sorted({x for j in pairs[cuts[i] : cuts[i + 1], 1] if (x := phrases.items[j]) is not None})
                    cleaned = texts[a + i] if clean else None
                    if clean and own.any():
                        cleaned = _without(found, lo, own, i)
                    out.append((hi - lo, int(own.sum()), names, None if cleaned is None else cleaned.decode("utf-8", "replace")))
            yield W.frame(out, RESULT.names)

    return find


def _without(found: W.Words, lo: int, hit: np.ndarray, i: int) -> bytes:
    """Text i without its runs of hit words and what stands between the words of a run."""
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    kept, at = [], found.begins[i]
    for first, after in zip(edges[::2], edges[1::2], strict=True):
        kept.append(found.buffer[at : found.starts[lo + first]])
        at = found.ends[lo + after - 1]
    return b"".join([*kept, found.buffer[at : found.begins[i + 1] - 1]])


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_hit, items): benchmark items found in each row and the words they cover. Null texts have no words."""
    find = passage_finder(phrases_of(benchmark), clean=False)
    return docs.select(F.col(key), find(F.col(text).cast("binary")).alias("f")).select(key, "f.n_words", "f.n_hit", "f.items")


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; other columns stay as they are."""
    find = passage_finder(phrases_of(benchmark), clean=True)
    return docs.withColumn(text, find(F.col(text).cast("binary"))["cleaned"])


def item_digest(items: list[str]) -> str:
    """Checksum of a sorted list of item names."""
    return hashlib.sha256(",".join(items).encode()).hexdigest()
