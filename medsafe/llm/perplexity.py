"""Quality rules: counts per text, and a perplexity band per language under a model of its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medsafe.llm import words as W
from medsafe.llm.word_model import log_perplexities, text_id
from medsafe.session import materialize

_SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"

#: Log perplexities are compared in steps of a hundredth, up to 25 from the median of their language.
STEP, PLACES = 0.01, 5_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT = StructType()
for _name in COUNTS:
    RESULT = RESULT.add(_name, "long")


def _repeated(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and those in three-word windows that the text has twice or more."""
    words = W.hashed_words(texts, W.byte_classes(W.SPACES, lower=False))
    windows, first = W.three_word_windows(words)
    owners = words.owners()
    keys = windows ^ W.mixed(owners[first].astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    hit = np.zeros(len(owners), bool)
    if len(twice):
        at = first[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
        for k in range(3):
            hit[at + k] = True
    return np.diff(words.offsets), np.bincount(owners[hit], minlength=len(texts))


@F.pandas_udf(RESULT)
def text_counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """The counts of ``COUNTS``."""
    for texts in batches:
        texts, out = [t or "" for t in texts], []
        for a, b in W.buffered(texts):
            part = texts[a:b]
            n_words, repeated = _repeated([t.encode("utf-8", "replace") for t in part])
            for i, t in enumerate(part):
                lines = [x for x in t.split("\n") if x.strip(" \t\r\v\f")]
                out.append((
                    n_words[i], len(t) - sum(map(t.count, _SPACES)), sum(map(t.count, _SYMBOLS)), len(lines) - len(set(lines)), repeated[i],
                ))
        yield W.frame(out, RESULT.names)


def best_band(good: np.ndarray, bad: np.ndarray) -> tuple[int, int]:
    """First and last place of the run that judges most texts rightly, given the number of good and bad ones at each place.

    It reaches halfway to the next bad text on either side, or to the end if there is none.
    """
    gain = np.cumsum(np.r_[0, good - bad])
    start = np.maximum.accumulate(np.where(gain == np.minimum.accumulate(gain), np.arange(len(gain)), 0))
    last = int(np.argmax(gain - gain[start]))
    first = int(start[last])
    inside = first + np.flatnonzero(good[first:last])
    if not len(inside):
        return 0, len(good) - 1
    before, after = np.flatnonzero(bad[: inside[0]]), inside[-1] + 1 + np.flatnonzero(bad[inside[-1] + 1 :])
    return int(before[-1] + inside[0] + 1) // 2 if len(before) else 0, int(inside[-1] + after[0]) // 2 if len(after) else len(good) - 1


def labelled_bands(scored: DataFrame, labels: DataFrame) -> tuple[DataFrame, tuple[float, float]]:
    """The band of each language with good and bad texts among ``labels`` (doc_id, quality), as (lang, low, high), and that of all together.

    Bands are distances from the language's median. Held-out rows have no part in them.
    """
    known = scored.join(labels.select("doc_id", "quality").dropna(), "doc_id").where(~W.held_out(F.col("doc_id")) & F.col("distance").isNotNull())
    place = F.greatest(F.lit(0), F.least(F.floor(F.col("distance") / STEP) + PLACES // 2, F.lit(PLACES - 1))).cast("int")
    # as many rows as languages and places
    seen = known.groupBy("lang", place.alias("place")).agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")).toPandas()

    def band(own: pd.DataFrame) -> tuple[float, float] | None:
        good, bad = (np.bincount(own["place"].astype(int), own[c].astype(float), PLACES) for c in ("good", "bad"))
        if not good.any() or not bad.any():
            return None
        low, high = best_band(good, bad)
        return (low - PLACES // 2) * STEP if low else -np.inf, (high + 1 - PLACES // 2) * STEP if high < PLACES - 1 else np.inf

    bands = [(lang, *map(float, found)) for lang, own in seen.groupby("lang") if (found := band(own))]
    return scored.sparkSession.createDataFrame(bands, "lang string, low double, high double"), band(seen) or (-np.inf, np.inf)


def quality_verdicts(docs: DataFrame, labels: DataFrame | None = None, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """(key, counts, log_perplexity, base_failed, kept) for each row.

    Texts under 50 words, or with more than half of their words in repeated windows, fail. Others are kept
    while their perplexity lies in the band that ``labels`` (doc_id, quality) give for their language, or for all
    languages together where one has no labels of both kinds. Without labels there are no bands. Texts of nothing
    but marks are dropped. A null text has no words; rows without a language count as one language.
    """
    name = F.coalesce(F.col(lang), F.lit(""))
    counted = docs.select(F.col(key).alias("doc_id"), name.alias("lang"), text_id(text, lang).alias("text_id"), text_counts(text).alias("q"))
    scored = materialize(counted.select("doc_id", "lang", "text_id", "q.*").join(log_perplexities(docs, text, lang), "text_id", "left"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = scored.withColumn("base_failed", failed)
    inside = F.col("log_perplexity").isNotNull()
    if labels is not None:
        # one row for each language
        medians = rows.where(~failed).groupBy("lang").agg(F.percentile_approx("log_perplexity", 0.5, 10_000).alias("median"))
        rows = rows.join(F.broadcast(medians), "lang", "left").withColumn("distance", F.col("log_perplexity") - F.col("median"))
        bands, (low, high) = labelled_bands(rows.where(~failed), labels)
        rows = rows.join(F.broadcast(bands), "lang", "left")
        inside &= (F.col("distance") >= F.coalesce("low", F.lit(low))) & (F.col("distance") < F.coalesce("high", F.lit(high)))
    return rows.select(F.col("doc_id").alias(key), *COUNTS, "log_perplexity", "base_failed", (~failed & F.coalesce(inside, F.lit(False))).alias("kept"))
