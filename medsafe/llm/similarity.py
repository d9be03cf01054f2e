"""Jaccard similarity join over word n-grams by prefixes under many global orders.

Each global order ranks all shingles by its own hash. The first shingle of a set
under one order is also the first of a similar set with a probability equal to their
similarity. Documents become candidates when they share the first shingle under three
orders at once; there are as many such triples as miss a pair at the threshold at most once in
five million: 12 for a similarity of 0.9, 22 for 0.8. All orders together then filter the
candidates before the sets are compared exactly. Equal sets are one node throughout, so copies cost no pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from medsafe.llm import words as W
from medsafe.llm.graph import connected_components
from medsafe.llm.storage import stored

TOGETHER = 3
#: Chances to miss a pair at the threshold: among the candidates, and by the filter after them.
MISSED, FILTERED = 2e-7, 1e-10
#: Sets compared by one task; larger groups are split into pairs of blocks.
BLOCK = 500

_CLASSES = W.byte_classes(W.SPACES, lower=True)


class Measure(NamedTuple):
    """What counts as similar, with the orders needed to find it and the least number of first shingles shared under them."""

    length: int
    percent: int
    least_shared: int
    flips: np.ndarray
    factors: np.ndarray


def measure(length: int = 3, percent: int = 90) -> Measure:
    """Similarity of at least ``percent`` between the sets of runs of ``length`` words."""
    if length < 1 or not 0 < percent <= 100:
        raise ValueError(f"no similarity of {percent} % over runs of {length} words")
    s = percent / 100
    triples = math.ceil(math.log(MISSED) / math.log(1 - s**TOGETHER)) if percent < 100 else 1
    n, least, chance = triples * TOGETHER, 0, 0.0
    while least < n and (chance := chance + math.comb(n, least) * s**least * (1 - s) ** (n - least)) <= FILTERED:
        least += 1
    draws = np.random.default_rng(20).integers(0, 2**64, (2, n), dtype=np.uint64)
    return Measure(length, percent, least, draws[0], draws[1] | np.uint64(1))


def shingle_sets(texts: list[bytes | None], length: int = 3) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text: runs of ``length`` words, or all of fewer words."""
    for a, b in W.buffered(texts):
        found = W.hashed_words(texts[a:b], _CLASSES)
        windows, first = W.word_windows(found, length)
        cuts = np.searchsorted(first, found.offsets)
        for i in range(b - a):
            lo, hi = found.offsets[i], found.offsets[i + 1]
            if 0 < hi - lo < length:
                yield W.mixed(W.combined([found.hashes[k : k + 1] for k in range(lo, hi)]) + np.uint64(hi - lo))
            else:
                yield np.unique(windows[cuts[i] : cuts[i + 1]])


def _firsts(sets: list[np.ndarray], by: Measure) -> np.ndarray:
    """The first shingle of each (non-empty) set under each order."""
    flat = np.concatenate(sets)
    at = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), len(by.flips)), np.uint64)
    for k in range(len(by.flips)):
        out[:, k] = np.minimum.reduceat((flat ^ by.flips[k]) * by.factors[k], at)
    return out


_USUAL = measure()
ORDERS = len(_USUAL.flips)


def firsts(shingles: np.ndarray) -> np.ndarray:
    """The first shingle of one (non-empty) set under each order."""
    return _firsts([shingles], _USUAL)[0].view(np.int64)


def _id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketched(by: Measure) -> Callable[[Column], Column]:
    @F.pandas_udf(StructType().add("n_shingles", "long").add("set_id", "binary").add("prefixes", ArrayType(LongType())))
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ns, ids, prefixes, group = [], [], [], []

            def flush() -> None:
                if group:
                    f = _firsts(group, by)
                    keys = f[:, ::TOGETHER] * np.uint64(7) + f[:, 1::TOGETHER] * np.uint64(11) + f[:, 2::TOGETHER] * np.uint64(13)
                    prefixes.extend(list(W.mixed(keys).view(np.int64)))
                    group.clear()

            full = []
            for s in shingle_sets(list(texts), by.length):
                ns.append(len(s))
                ids.append(_id(s) if len(s) else None)
                full.append(len(s) > 0)
                if len(s):
                    group.append(s)
                    if len(group) == 500:
                        flush()
            flush()
            each = iter(prefixes)
            yield W.frame(list(zip(ns, ids, [next(each) if x else None for x in full], strict=True)), ["n_shingles", "set_id", "prefixes"])

    return sketched


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def spanning_links(sets: list[np.ndarray], by: Measure) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links do.

    Each set is compared with those not reached so far, after all orders have
    filtered them; sets already connected aren't compared again.
    """
    firsts, sizes, links = _firsts(sets, by), np.array(list(map(len, sets))), []
    left = np.arange(len(sets))
    while len(left):
        frontier, left = [int(left[0])], left[1:]
        while frontier and len(left):
            x = frontier.pop()
            likely = ((firsts[left] == firsts[x]).sum(axis=1) >= by.least_shared) & (
                100 * np.minimum(sizes[left], sizes[x]) >= by.percent * np.maximum(sizes[left], sizes[x])
            )
            reached = np.zeros(len(left), bool)
            for i in np.flatnonzero(likely):
                if _linked(sets[x], sets[left[i]], by.percent):
                    reached[i] = True
                    links.append((x, int(left[i])))
                    frontier.append(int(left[i]))
            left = left[~reached]
    return links


def _links_of_block(rows: pd.DataFrame, by: Measure) -> pd.DataFrame:
    rows = rows.drop_duplicates("set_id")
    ids = list(rows["set_id"])
    found = spanning_links([np.frombuffer(s, np.uint64) for s in rows["shingles"]], by) if len(ids) > 1 else []
    return W.frame([(ids[a], ids[b]) for a, b in found], ["u", "v"])


def _packed(length: int) -> Callable[[Column], Column]:
    @F.pandas_udf(StructType().add("set_id", "binary").add("shingles", "binary"))
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = list(shingle_sets(list(texts), length))
            yield W.frame([(_id(s), s.tobytes()) for s in sets], ["set_id", "shingles"])

    return packed


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 3, percent: int = 90) -> DataFrame:
    """(key, n_shingles, component_id) for each row of ``docs``.

    Two rows are linked when their sets of shingles of ``length`` words have a Jaccard similarity of
    at least ``percent`` in a hundred; ``component_id`` is the smallest key reachable by links. Equal texts, repeated
    rows included, share a component. A null or blank text has no shingles and keeps its own key.
    Null keys are ignored in the minimum.
    """
    by = measure(length, percent)
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    sketch = stored(rows.select("doc_id", _sketched(by)("text").alias("s")).select("doc_id", "s.*"), "word_run_sketches")
    sets = sketch.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("prefixes").alias("prefixes")
    )
    shared = sets.select("set_id", F.posexplode("prefixes").alias("place", "prefix"))
    leaders = shared.groupBy("place", "prefix").agg(F.min("set_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    likely = connected_components(shared.join(leaders, ["place", "prefix"]).select("set_id", "leader"))
    sizes = likely.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = (
        likely.join(sizes, "component")
        .join(sets.select(F.col("set_id").alias("node"), "doc_id"), "node")
        .select("doc_id", F.col("node").alias("wanted"), "component", "blocks")
    )
    packed = (
        rows.alias("r").join(members.alias("m"), F.col("r.doc_id").eqNullSafe(F.col("m.doc_id")))
        .select("wanted", "component", "blocks", _packed(length)("text").alias("s"))
        .where("s.set_id = wanted")
        .select("component", "blocks", "s.*", F.pmod(F.xxhash64("s.set_id"), "blocks").alias("own"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    )
    links = packed.groupBy("component", "low", "high").applyInPandas(lambda rows: _links_of_block(rows, by), "u binary, v binary")
    groups = connected_components(stored(links, "similar_texts")).withColumnRenamed("node", "set_id")
    whole = sets.select("set_id", F.col("doc_id").alias("least")).join(groups, "set_id", "left")
    named = whole.where("component is not null").groupBy("component").agg(F.min("least").alias("named"))
    final = whole.join(named, "component", "left").select("set_id", F.coalesce("named", "least").alias("component_id"))
    return sketch.join(final, "set_id", "left").select(
        F.col("doc_id").alias(key), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 3, percent: int = 90) -> DataFrame:
    """One row of each group of similar documents: the one with the smallest key.

    Other columns stay as they are. Of rows that repeat a key, one stays for each different text;
    rows without words or without a key are no copies of others.
    """
    groups = similar_documents(docs, key, text, length, percent)
    own, kept_key = (W.fresh_name(docs, c) for c in ("text_hash", "kept_key"))
    kept = groups.where(F.col(key) == F.col("component_id")).select(F.col(key).alias(kept_key)).distinct()
    rows = docs.join(kept, docs[key] == F.col(kept_key), "left_semi").withColumn(own, F.xxhash64(text))
    return rows.dropDuplicates([key, own]).drop(own).unionByName(docs.where(F.col(key).isNull()))
