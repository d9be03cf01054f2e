"""Language identification of mixed texts.

Every letter belongs to a script, and a word is only scored for the languages that use its
script. The scores come from letter trigrams. A Viterbi pass with a price for each change of
language then labels all words of a text, so single odd words don't break a span.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from medsafe.llm import words as W

#: Texts of each language used for learning, about.
TRAINING_ROWS = 3_000
SWITCH_PRICE = 12.0
#: Characters labelled together; all texts advance word by word at once, so more of them cost fewer steps.
TOGETHER = 1 << 21
_TABLE = 1 << 16
_LETTERS = 0x33480
#: First code points of the blocks of scripts; a letter has the script of the last block before it.
_SCRIPTS = [
    (0x0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"), (0x600, "arabic"),
    (0x900, "indic"), (0xE00, "southeast asian"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "japanese"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
]


@cache
def _letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its lower case, or 0 if it is no letter, and the number of its script."""
    lower, script = np.zeros(_LETTERS, np.uint32), np.zeros(_LETTERS, np.uint8)
    for i, (a, _) in enumerate(_SCRIPTS):
        script[a:] = i
    for code in range(_LETTERS):
        c = chr(code)
        if unicodedata.category(c)[0] == "L":
            lower[code] = ord(c.lower()) if len(c.lower()) == 1 else code
    return lower, script


class LetterWords(NamedTuple):
    """Words of letters: places of trigrams in the score table, starts and ends, scripts, and the words of each text."""

    trigrams: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    offsets: np.ndarray
    begins: np.ndarray


def letter_words(texts: list[str]) -> LetterWords:
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    lower, script = _letter_tables()
    codes = np.minimum(codes, _LETTERS - 1)
    c = lower[codes]
    edges = np.flatnonzero(np.diff(c != 0, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    before, after = np.roll(c, 1), np.roll(c, -1)
    h = c * np.uint32(0x9E3779B1) + before * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D)
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return LetterWords((h >> np.uint32(16)).astype(np.int32), starts, ends, script[codes[starts]], np.searchsorted(starts, begins), begins)


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> Model:
    """Trigram scores and scripts of each language, from about ``rows`` different texts of each, or all if it has fewer."""
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    # one row for each language
    sizes = known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 40)).cast("double") * F.col("n") < F.lit(float(rows)) * (1 << 40)
    sample = known.join(F.broadcast(sizes), "lang").where(drawn).select("text", "lang").distinct().toPandas()
    languages = sorted(sample["lang"].unique())
    counts = np.full((_TABLE, len(languages)), 0.1)
    uses = np.zeros((len(_SCRIPTS), len(languages)))
    for i, name in enumerate(languages):
        texts = list(sample["text"][sample["lang"] == name])
        for a, b in W.buffered(texts, TOGETHER):
            found = letter_words(texts[a:b])
            inside = np.repeat(found.starts - np.cumsum(found.ends - found.starts) + (found.ends - found.starts), found.ends - found.starts)
            counts[:, i] += np.bincount(found.trigrams[inside + np.arange(len(inside))], minlength=_TABLE)
            uses[:, i] += np.bincount(found.scripts, minlength=len(_SCRIPTS))
    scores = np.log(counts / counts.sum(axis=0))
    allowed = uses >= 0.01 * np.maximum(uses.sum(axis=0), 1)
    # a script that no language was seen in leaves all of them open
    allowed |= ~allowed.any(axis=1, keepdims=True)
    return Model(languages, (scores - scores.mean(axis=1, keepdims=True)).astype(np.float32), allowed)


def labelled_words(scores: np.ndarray, offsets: np.ndarray, price: float = SWITCH_PRICE) -> np.ndarray:
    """The best language of each word, with ``price`` for each change inside a text.

    All texts advance together, word by word; the longest come first, so that those still
    running are always the first rows.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = offsets[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(longest), side="left")
    stays = np.zeros(scores.shape, bool)
    leader = np.zeros(len(scores), np.int16)
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    for t in range(longest):
        k = running[t]
        now, at = best[:k], first[:k] + t
        top = now.max(axis=1, keepdims=True) - price
        leader[at] = now.argmax(axis=1)
        stays[at] = now >= top
        np.maximum(now, top, out=now)
        now += scores[at]
    labels, last = np.zeros(len(scores), np.int16), best.argmax(axis=1)
    for t in reversed(range(longest)):
        k = running[t]
        at = first[:k] + t
        labels[at] = last[:k]
        last[:k] = np.where(stays[at, last[:k]], last[:k], leader[at])
    return labels


SPANS = ArrayType(StructType().add("start", "long").add("end", "long").add("lang", "string"))
RESULT = StructType().add("lang", "string").add("score", "double").add("spans", SPANS)


def language_finder(model: Model) -> Callable[[Column], Column]:
    """A column function from text to its main language, the share of letters in it, and the span of each language.

    Null texts and texts without letters are ``und``, with a score of 0.
    """

    @F.pandas_udf(RESULT)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts, out = [t or "" for t in texts], []
            for a, b in W.buffered(texts, TOGETHER):
                found = letter_words(texts[a:b])
                if not len(found.starts) or not model.languages:
                    out += [("und", 0.0, [])] * (b - a)
                    continue
                bounds = np.stack([found.starts, found.ends], axis=1).reshape(-1)
                scores = np.add.reduceat(model.scores[found.trigrams], bounds, axis=0)[::2]
                scores[~model.scripts[found.scripts]] = -1e4
                labels = labelled_words(scores, found.offsets)
                sizes = found.ends - found.starts
                for i in range(b - a):
                    lo, hi = found.offsets[i], found.offsets[i + 1]
                    if lo == hi:
                        out.append(("und", 0.0, []))
                        continue
                    own = labels[lo:hi]
                    letters = np.bincount(own, sizes[lo:hi], len(model.languages))
                    cuts = np.flatnonzero(np.diff(own, prepend=-1))
                    ends = np.append(cuts[1:], hi - lo) - 1
                    spans = [
                        (int(found.starts[lo + x] - found.begins[i]), int(found.ends[lo + y] - found.begins[i]), model.languages[own[x]])
                        for x, y in zip(cuts, ends, strict=True)
                    ]
                    out.append((model.languages[letters.argmax()], float(letters.max() / letters.sum()), spans))
            yield W.frame(out, RESULT.names)

    return find
