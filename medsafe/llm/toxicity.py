"""Toxicity scores from a weighted finite-state grammar of clauses.

Small transducers read a clause as a sequence of word classes. One relabels insults and
threats in the scope of a negation, one those in reported speech, one those aimed at a
person; composed, they are a single machine that names each attack by its context. The
weight of each context and the stems of insults are learned from labelled texts, so the
grammar also works where insults are inflected or invented.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from medsafe.llm import words as W
from medsafe.llm.similarity import ORDERS, firsts, shingle_sets

#: Labelled texts used for learning, about; more don't change the weights much.
TRAINING_ROWS = 6_000

# Word classes in English, German, French and Spanish.
INSULTS = "idiot moron stupid loser scum trash worthless disgusting pathetic clown dumb filth dummkopf abschaum trottel crétin connard ordure imbécil estúpido basura escoria"
THREATS = "kill murder strangle stab hurt töten umbringen verprügeln tuer frapper étrangler matar golpear apuñalar"
TARGETS = "you your yourself du dich dir ihr euch toi te vous ti usted ustedes"
NEGATIONS = "not never no isn't aren't don't nicht kein keine nie pas jamais nunca tampoco"
REPORTS = "said says wrote claimed called reported quoted sagte schrieb nannte a-dit écrit dijo escribió llamó"

#: What the composed machine calls an attack, with its weight before any learning.
#: Doubtful words start like insults and like innocent words; ``repeated`` counts them from the second on.
CONTEXTS = {"insult": 3.0, "aimed": 4.0, "negated": 1.0, "quoted": 1.0, "threat": 3.0, "doubtful": 0.5, "repeated": 1.0}
_WORDS = ("insult", "doubtful", "threat", "target", "negation", "report", "word")


class Transducer(NamedTuple):
    """``arcs[state, symbol] = (next state, output)``; a missing arc copies the symbol and goes to ``rest[state]``."""

    arcs: dict[tuple[int, str], tuple[int, str]]
    rest: dict[int, int]

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol)) or (self.rest[state], symbol)

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this one writes."""
        numbers, todo, arcs = {(0, 0): 0}, [(0, 0)], {}
        while todo:
            a, b = pair = todo.pop()
            for symbol in _WORDS:
                x, middle = self.step(a, symbol)
                y, output = other.step(b, middle)
                if (x, y) not in numbers:
                    numbers[x, y] = len(numbers)
                    todo.append((x, y))
                arcs[numbers[pair], symbol] = (numbers[x, y], output)
        return Transducer(arcs, {})


#: A negation reaches over the next three words.
NEGATION = Transducer(
    {(s, "negation"): (3, "word") for s in range(4)} | {(s, x): (s - 1, "negated") for s in (1, 2, 3) for x in ("insult", "threat")},
    {0: 0, 1: 0, 2: 1, 3: 2},
)
#: What follows a verb of speech is quoted to the end of the clause.
REPORTED = Transducer(
    {(0, "report"): (1, "word")} | {(1, x): (1, "quoted") for x in ("insult", "threat", "negated")}, {0: 0, 1: 1}
)
#: An insult after a word for the reader is aimed; a threat counts once such a word stands beside it.
AIMED = Transducer(
    {(0, "target"): (1, "word"), (1, "target"): (1, "word"), (2, "target"): (1, "threat"), (1, "insult"): (1, "aimed"),
     (1, "threat"): (1, "threat"), (0, "threat"): (2, "word"), (2, "threat"): (2, "word")},
    {0: 0, 1: 1, 2: 2},
)
GRAMMAR = NEGATION.then(REPORTED).then(AIMED)

_CLAUSE_END = re.compile(r"[.!?;\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:['-][^\W\d_]+)*")


class Model(NamedTuple):
    stems: list[str]
    doubtful: list[str]
    weights: list[float]
    bias: float


class Attacks(NamedTuple):
    """Patterns for the start of words: any attack, a sure insult, a doubtful one."""

    any: re.Pattern
    insult: re.Pattern
    doubtful: re.Pattern


def _attacks(stems: list[str], doubtful: list[str]) -> Attacks:
    sure, maybe = ("|".join(map(re.escape, sorted(x))) or "(?!)" for x in (stems, doubtful))
    return Attacks(re.compile(rf"\b(?:{sure}|{maybe}|{'|'.join(THREATS.split())})"), re.compile(sure), re.compile(maybe))


_CLASS = {w: kind for kind, ws in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in ws.split()}


def clause_counts(text: str, attacks: Attacks) -> list[int]:
    """How many attacks of each context the clauses of a text hold."""
    found: Counter[str] = Counter()
    text = text.lower()
    if attacks.any.search(text):
        for clause in _CLAUSE_END.split(text):
            if attacks.any.search(clause):
                state = 0
                for w in _WORD.findall(clause):
                    kind = "insult" if attacks.insult.match(w) else "doubtful" if attacks.doubtful.match(w) else _CLASS.get(w, "word")
                    state, output = GRAMMAR.step(state, kind)
                    found[output] += 1
    found["repeated"] = max(0, found["doubtful"] - 1)
    return [found[c] for c in CONTEXTS]


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For words and their beginnings: in how many texts they occur, and in how many toxic ones."""
    every, toxic = Counter(), Counter()
    for rows in batches:
        for text, label in zip(rows["text"], rows["toxic"], strict=True):
            stems = {w[:k] for w in set(_WORD.findall(text.lower())) for k in range(4, min(len(w), 12) + 1)}
            every.update(stems)
            if label:
                toxic.update(stems)
    yield W.frame([(s, toxic[s], n) for s, n in every.items()], ["stem", "toxic", "n"])


@F.pandas_udf(ArrayType(LongType()))
def _first_shingles(texts: pd.Series) -> pd.Series:
    return pd.Series([list(firsts(s)) if len(s) else [0] * ORDERS for s in shingle_sets([t.encode("utf-8", "replace") for t in texts])], dtype=object)


def _without_kin(sample: DataFrame) -> DataFrame:
    """The sample with one text of each family of near copies, which would vouch for each other's words.

    Of texts with the same first shingle under any of 36 orders, one stays. The table that decides this
    is as small as the sample.
    """
    found = sample.select(F.xxhash64("text").alias("text_hash"), _first_shingles("text").alias("firsts")).toPandas()
    shingles = np.array(found["firsts"].tolist(), np.int64).reshape(-1, ORDERS)
    left = np.arange(len(found))
    for k in range(ORDERS):
        left = left[np.sort(np.unique(shingles[left, k], return_index=True)[1])]
    kept = sample.sparkSession.createDataFrame([(int(x),) for x in found["text_hash"].iloc[left]], "kept long")
    return sample.join(F.broadcast(kept), F.xxhash64("text") == F.col("kept"), "left_semi").dropDuplicates(["text"])


def _insult_stems(sample: DataFrame, share: float) -> tuple[list[str], list[str]]:
    """Sure and doubtful beginnings of insults: at least 80 % and 30 % of the texts with them are toxic.

    The shortest ones are taken, and lengthened while they cover as many texts.
    """
    counts = sample.coalesce(8).mapInPandas(_stem_counts, "stem string, toxic long, n long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    p = F.col("toxic") / F.col("n")
    gain = F.col("toxic") * F.log(p / share) + F.when(p < 1, (F.col("n") - F.col("toxic")) * F.log((1 - p) / (1 - share))).otherwise(0)
    rows = counts.where((p >= max(0.3, 2 * share)) & (gain >= 12)).select("stem", "toxic", (p >= 0.8).alias("sure")).collect()
    kept: dict[bool, set[str]] = {}
    for sure in (True, False):
        found = {r["stem"]: r["toxic"] for r in rows if r["sure"] == sure}
        kept[sure] = set()
        for stem in sorted(found, key=len):
            if not any(stem[:k] in kept[sure] for k in range(4, len(stem))):
                kept[sure].add(max((s for s in found if s.startswith(stem) and found[s] >= 0.97 * found[stem]), key=len))
    unsure = {s for s in kept[False] if not any(s.startswith(x) for x in kept[True])}
    # longer sure forms of a doubtful beginning are the same word inflected
    return sorted(s for s in kept[True] if not any(s.startswith(x) for x in unsure)), sorted(unsure)


def learn(labelled: DataFrame, text: str = "text", toxic: str = "toxic", rows: int = TRAINING_ROWS) -> Model:
    """Insult stems and context weights from about ``rows`` labelled texts.

    Without labels of both kinds, the built-in word lists and weights hold.
    """
    known = labelled.select(F.col(text).alias("text"), (F.col(toxic) == 1).alias("toxic")).dropna()
    insults = INSULTS.split()
    n = known.count()
    if n:
        known = _without_kin(known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < (1 << 20) * min(1.0, rows / n))).cache()
    share = (known.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0) if n else 0.0
    if not 0 < share < 1:
        return Model(insults, [], list(CONTEXTS.values()), -4.0)
    learned, doubtful = _insult_stems(known, share)
    stems = learned + [w for w in insults if not any(w.startswith(s) for s in learned)]
    attacks = _attacks(stems, doubtful)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield W.frame([(clause_counts(t, attacks), y) for t, y in zip(b["text"], b["toxic"], strict=True)], ["found", "toxic"])

    seen = known.mapInPandas(counted, "found array<int>, toxic boolean").groupBy("found", "toxic").count().toPandas()
    known.unpersist()
    x = np.log1p(np.array(seen["found"].tolist(), float))
    weights, bias = _fitted(x, seen["toxic"].to_numpy(float), seen["count"].to_numpy(float))
    return Model(stems, doubtful, weights.tolist(), bias)


def _fitted(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps, drawn towards the weights of ``CONTEXTS``; attacks never lower a score."""
    x = np.column_stack([x, np.ones(len(x))])
    prior = np.array([*CONTEXTS.values(), -4.0])
    strength = np.array([*[0.5] * len(CONTEXTS), 0.01])
    w = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (n * (p - y)) + strength * (w - prior)
        bend = (x * (n * p * (1 - p))[:, None]).T @ x + np.diag(strength)
        w = w - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return np.maximum(w[:-1], 0), float(w[-1])


def toxicity_score(model: Model) -> Callable[[Column], Column]:
    """A column function from text to a score of 0 to 1; null and empty texts get that of a text without attacks."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        attacks = _attacks(model.stems, model.doubtful)
        weights = np.array(model.weights)
        for texts in batches:
            counts = np.array([clause_counts(t, attacks) if t else [0] * len(CONTEXTS) for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.log1p(counts.reshape(-1, len(CONTEXTS))) @ weights + model.bias, -30, 30))))

    return score


def labelled_for_training(docs: DataFrame, labels: DataFrame, key: str = "doc_id", rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` texts with their labels, outside the held-out quarter.

    The labels are sampled before they meet the texts, so they are few enough to go to every task
    and no text is shuffled.
    """
    known = labels.where(~W.held_out(F.col(key))).select(key, "toxic").dropna()
    share = min(1.0, rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < (1 << 20) * share)
    return docs.select(key, "text").join(F.broadcast(sample), key)
