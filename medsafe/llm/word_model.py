"""Interpolated modified Kneser-Ney models of three-word runs, counted and applied as distributed tables.

Words are 64-bit hashes of their exact spelling. Texts fall into two halves, and each half is scored by
the counts of the other, so no text vouches for itself. The least hash of its runs decides on a
text's half, which near copies mostly share. Every run has one row with its count in both halves;
no table has to fit into a task or the driver. Marks that stand alone are no words: as separators they
are easy to foresee, and would hide the words between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medsafe.llm import words as W
from medsafe.llm.storage import stored

ORDER = 3
_CLASSES = W.byte_classes(W.SPACES, lower=False)
_LETTERS = W.byte_classes(W.NON_ALPHANUMERIC, lower=False) > 0


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word of each text after the two before it; 0 stands before the first word."""
    for rows in batches:
        texts = [t.encode("utf-8", "replace") for t in rows["text"]]
        ids, langs = rows["text_id"].to_numpy(), rows["model"].to_numpy()
        for a, b in W.buffered(texts):
            found = W.hashed_words(texts[a:b], _CLASSES)
            letters = np.cumsum(_LETTERS[np.frombuffer(found.buffer, np.uint8)])
            real = letters[found.ends - 1] - letters[found.starts] + _LETTERS[np.frombuffer(found.buffer, np.uint8)[found.starts]] > 0
            owners, h = found.owners()[real], found.hashes[real].view(np.int64)
            offsets = np.searchsorted(owners, np.arange(b - a + 1))
            place = np.arange(len(h)) - offsets[owners]
            runs = {f"w{ORDER - k}": np.where(place >= k, np.roll(h, k), 0) for k in range(ORDER)}
            spread = W.mixed(sum(w.view(np.uint64) * np.uint64(2 * i + 3) for i, w in enumerate(runs.values())))
            full = np.flatnonzero(np.diff(offsets))
            half = np.zeros(b - a, np.int64)
            if len(full):
                half[full] = W.mixed(np.minimum.reduceat(spread, offsets[full])) & np.uint64(1)
            yield pd.DataFrame({"text_id": ids[a:b][owners], "half": half[owners], "model": langs[a:b][owners], **runs})


def _discounted(grams: DataFrame) -> DataFrame:
    """``grams`` with the discount of each count: one each for counts of one, two and more, by model and half."""
    tallies = grams.groupBy("model").agg(*(F.count_if(F.col(f"n{h}") == k).alias(f"t{h}{k}") for h in (0, 1) for k in (1, 2, 3, 4)))

    def cut(h: int) -> Column:
        t1, t2, t3, t4 = (F.col(f"t{h}{k}") for k in (1, 2, 3, 4))
        y = F.coalesce(F.try_divide(t1, t1 + 2 * t2), F.lit(0.5))
        cuts = [F.coalesce(k - (k + 1) * y * F.try_divide(b, a), F.lit(k / 2)) for k, a, b in ((1, t1, t2), (2, t2, t3), (3, t3, t4))]
        one, two, more = (F.greatest(F.lit(0.05), F.least(c, F.lit(k - 0.05))) for k, c in enumerate(cuts, 1))
        n = F.col(f"n{h}")
        return F.when(n == 0, 0.0).when(n == 1, one).when(n == 2, F.least(two, F.lit(1.95))).otherwise(more)

    # one row for each language
    joined = grams.join(F.broadcast(tallies), "model")
    return joined.select(*grams.columns, cut(0).alias("cut0"), cut(1).alias("cut1"))


def _chances(grams: list[DataFrame]) -> DataFrame:
    """The chance of the last word of each longest run given those before it, by the counts of each half."""
    known = grams[0].groupBy("model").agg(*(F.count_if(F.col(f"n{h}") > 0).alias(f"v{h}") for h in (0, 1)))
    lower = known.select("model", *((1 / (F.col(f"v{h}") + 1)).alias(f"p{h}") for h in (0, 1)))
    for k, own in enumerate(grams, 1):
        words = [f"w{i}" for i in range(ORDER - k + 1, ORDER + 1)]
        own = _discounted(own)
        before = own.groupBy("model", *words[:-1]).agg(*(F.sum(f"{x}{h}").alias(f"{x}_all{h}") for x in ("n", "cut") for h in (0, 1)))
        if k == 1:
            before, lower = F.broadcast(before), F.broadcast(lower)
        joined = own.join(before, ["model", *words[:-1]]).join(lower, ["model", *words[1:]])
        lower = joined.select("model", *words, *(
            F.when(F.col(f"n_all{h}") == 0, F.col(f"p{h}"))
            .otherwise((F.col(f"n{h}") - F.col(f"cut{h}") + F.col(f"cut_all{h}") * F.col(f"p{h}")) / F.col(f"n_all{h}")).alias(f"p{h}")
            for h in (0, 1)
        ))
    return lower


def _all_lengths(longest: DataFrame) -> list[DataFrame]:
    """Runs of one word up to the longest; shorter ones count the different words seen before them."""
    grams = [stored(longest, "runs_of_words")]
    for k in range(2, ORDER + 1):
        shorter = grams[-1].groupBy("model", *(f"w{i}" for i in range(k, ORDER + 1))).agg(*(F.count_if(F.col(f"n{h}") > 0).alias(f"n{h}") for h in (0, 1)))
        grams.append(stored(shorter, "runs_of_words"))
    return grams[::-1]


def text_id(text: str, lang: str) -> Column:
    """Equal for equal texts of one language."""
    return F.xxhash64(F.coalesce(F.col(lang), F.lit("")), F.col(text))


def log_perplexities(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """(text_id, log_perplexity) for each different text with words: the mean of -ln of its words' chances.

    Each language has its own model, over all rows; rows without a language share one.
    """
    rows = docs.select(text_id(text, lang).alias("text_id"), F.xxhash64(F.coalesce(F.col(lang), F.lit(""))).alias("model"), F.col(text).alias("text"))
    words = [f"w{i}" for i in range(1, ORDER + 1)]
    runs = rows.where("text is not null").mapInPandas(_runs, ", ".join(f"{c} long" for c in ("text_id", "half", "model", *words)))
    longest = runs.groupBy("model", *words).agg(*(F.count_if(F.col("half") == h).alias(f"n{h}") for h in (0, 1)))
    chance = F.when(F.col("half") == 0, F.col("p1")).otherwise(F.col("p0"))
    return runs.join(_chances(_all_lengths(longest)), ["model", *words]).groupBy("text_id").agg((-F.avg(F.log(chance))).alias("log_perplexity"))
