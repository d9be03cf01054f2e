"""Personal data: fixed patterns, and a conditional random field over word shapes for what they miss.

The field reads the surroundings of every word with a digit or an at sign, since all kinds of
data it knows have one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medsafe.llm import crf
from medsafe.llm.pii_examples import LABELS, Sentence, labelled_sentences
from medsafe.llm.spans import SPANS, Span, overlaps
from medsafe.llm.words import frame

KINDS = ("email", "ip", "card", "phone")
#: Characters on both sides of a number that the field reads too.
SURROUNDINGS = 40

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SEED = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"\S+")


def _digits(s: str) -> str:
    return re.sub(r"[^0-9]", "", s)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return sum(doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, card numbers with a right checksum, international phone numbers."""
    found = []
    if "@" in text:
        found += [(*m.span(), "email") for m in _EMAIL.finditer(text)]
    if _SEED.search(text):
        found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        found += [(*m.span(), "card") for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return found


def _shape(token: str) -> str:
    """The token with letters as x or X and digits as 9, each run once."""
    s = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", lambda m: "X" if m[0][0].isupper() else "x", token))
    return s if len(s) < 24 else s[:24] + "~"


def _traits(tokens: Sequence[str]) -> list[list[str]]:
    shapes = ["<", *map(_shape, tokens), ">"]
    out = []
    for i, t in enumerate(tokens, 1):
        n = sum(map(str.isdigit, t))
        core = shapes[i].rstrip(".,;:!?")
        out.append([f"s{core}", f"n{min(n, 20)}", f"p{shapes[i - 1]}", f"f{shapes[i + 1]}", f"a{'@' in t}{n > 0}", f"c{t[0]}" if not t[0].isalnum() else "c"])
    return out


class Tagger(NamedTuple):
    numbers: dict[str, int]
    field: crf.Field

    def labels(self, sentences: Sequence[Sequence[str]]) -> list[list[str]]:
        spare = len(self.numbers)
        coded = [[[self.numbers.get(f, spare) for f in traits] for traits in _traits(s)] for s in sentences]
        return [[LABELS[i] for i in own] for own in self.field.decode(coded)] if coded else []


def train(sentences: Sequence[Sentence]) -> Tagger:
    """A tagger from labelled sentences."""
    traits = [_traits([t for t, _ in s]) for s in sentences]
    numbers = {f: i for i, f in enumerate(dict.fromkeys(f for s in traits for own in s for f in own))}
    coded = [[[numbers[f] for f in own] for own in s] for s in traits]
    return Tagger(numbers, crf.fit(coded, [[LABELS.index(k) for _, k in s] for s in sentences], len(numbers), len(LABELS)))


@cache
def default_tagger() -> Tagger:
    return train(labelled_sentences())


def _passages(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around digits and at signs, cut at white space; overlapping ones are joined."""
    start = end = -1
    for m in _SEED.finditer(text):
        if m.start() < end - SURROUNDINGS // 2:
            continue
        a, b = max(0, m.start() - SURROUNDINGS), min(len(text), m.end() + SURROUNDINGS)
        while a > 0 and not text[a - 1].isspace():
            a -= 1
        while b < len(text) and not text[b].isspace():
            b += 1
        if a <= end:
            end = max(end, b)
        else:
            if end >= 0:
                yield start, end
            start, end = a, b
    if end >= 0:
        yield start, end


def _runs(text: str, at: int, tokens: Sequence[re.Match], labels: Sequence[str]) -> Iterator[Span]:
    """Spans of neighbouring tokens with one label, without the punctuation around them."""
    i = 0
    while i < len(tokens):
        j = i
        while j + 1 < len(tokens) and labels[j + 1] == labels[i]:
            j += 1
        a, b = at + tokens[i].start(), at + tokens[j].end()
        while b > a and text[b - 1] in ".,;:!?\"'|":
            b -= 1
        if labels[i] != "other" and _SEED.search(text, a, b):
            yield a, b, labels[i]
        i = j + 1


def personal_data_finder(tagger: Tagger) -> Callable[[Column], Column]:
    """A column function from text to the spans of personal data.

    Spans of the patterns always stay, with a score of 1; the field adds those that overlap none of
    them, with a score of 0.5. A null
    text has no spans.
    """

    @F.pandas_udf(StructType().add("spans", SPANS))
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts = [t or "" for t in texts]
            found = [pattern_spans(t) for t in texts]
            sure = [len(own) for own in found]
            asked = [(i, a, list(_TOKEN.finditer(t[a:b]))) for i, t in enumerate(texts) for a, b in _passages(t)]
            asked = [x for x in asked if x[2]]
            for (i, a, tokens), labels in zip(asked, tagger.labels([[m[0] for m in x[2]] for x in asked]), strict=True):
                found[i] += [s for s in _runs(texts[i], a, tokens, labels) if not overlaps(s[0], s[1], found[i])]
            yield frame([([(*s, 1.0 if k < n else 0.5) for k, s in enumerate(own)],) for own, n in zip(found, sure, strict=True)], ["spans"])

    return find
