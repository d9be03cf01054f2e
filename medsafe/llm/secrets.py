"""Secret detection: fixed patterns, and a character convolutional network over further candidates.

The network reads each candidate with its surroundings. It is trained in numpy on labelled
findings; its scores are calibrated on one part of those kept apart, and the threshold is the
highest that still finds the wanted share of the secrets in another part.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medsafe.llm.secret_findings import Finding, labelled_findings
from medsafe.llm.spans import SPANS, Span, masked, overlaps
from medsafe.llm.words import frame

KINDS = ("assign", "access", "hex", "model")
BEFORE, INSIDE, AFTER = 16, 40, 8
WIDTH, FILTERS, CODES, DEPTH = 5, 24, 97, 8

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=~-]{12,}")
_DIGIT, _LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")


def pattern_spans(text: str) -> list[Span]:
    """Assignments of 12 characters or more, access keys and long hexadecimal runs."""
    found = []
    if "=" in text or ":" in text:
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def _coded(rows: Sequence[tuple[str, str, str]]) -> np.ndarray:
    """Characters as small numbers: the end of what stands before, the candidate's start, what follows."""
    lines = [b[-BEFORE:].rjust(BEFORE, "\0") + c[:INSIDE].ljust(INSIDE, "\0") + a[:AFTER].ljust(AFTER, "\0") for b, c, a in rows]
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).reshape(len(lines), -1)
    return np.where(codes == 0, 0, np.where((codes >= 32) & (codes < 127), codes - 31, 96)).astype(np.int64)


class Network(NamedTuple):
    """Embedding, convolution, maximum over the candidate and over its surroundings, logistic output."""

    letters: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    out: np.ndarray
    slope: float = 1.0
    bias: float = 0.0
    threshold: float = 0.5

    def _layers(self, codes: np.ndarray):
        x = self.letters[codes]
        cuts = np.lib.stride_tricks.sliding_window_view(x, WIDTH, axis=1).transpose(0, 1, 3, 2).reshape(len(x), -1, WIDTH * DEPTH)
        h = np.maximum(cuts @ self.filters + self.shift, 0)
        inner = slice(BEFORE - 2, BEFORE + INSIDE - 2)
        outer = np.concatenate([h[:, : BEFORE - 2], h[:, BEFORE + INSIDE - 2 :]], axis=1)
        pooled = np.concatenate([h[:, inner].max(1), h[:, inner].mean(1), outer.max(1), np.ones((len(x), 1))], axis=1)
        return cuts, h, pooled

    def scores(self, rows: Sequence[tuple[str, str, str]]) -> np.ndarray:
        """Calibrated chances that the candidates are secrets."""
        parts = [self._layers(_coded(rows[i : i + 512]))[2] @ self.out for i in range(0, len(rows), 512)]
        return 1 / (1 + np.exp(-(self.slope * np.concatenate(parts) + self.bias)))


def _trained(codes: np.ndarray, y: np.ndarray, rounds: int, rng: np.random.Generator) -> Network:
    """Adam over small batches; the pooled maxima pass gradients to their places."""
    net = Network(rng.normal(0, 0.3, (CODES, DEPTH)), rng.normal(0, 0.2, (WIDTH * DEPTH, FILTERS)), np.zeros(FILTERS), np.zeros(3 * FILTERS + 1))
    weights, steps = [net.letters, net.filters, net.shift, net.out], 0
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    a, b = BEFORE - 2, BEFORE + INSIDE - 2
    for _ in range(rounds):
        for batch in np.array_split(rng.permutation(len(y)), max(1, len(y) // 64)):
            cuts, h, pooled = net._layers(codes[batch])
            error = (1 / (1 + np.exp(-pooled @ net.out)) - y[batch]) / len(batch)
            back = error[:, None] * net.out
            grow = np.zeros_like(h)
            grow[:, a:b] += back[:, None, FILTERS : 2 * FILTERS] / (b - a)
            n, f = np.arange(len(batch))[:, None], np.arange(FILTERS)
            np.add.at(grow, (n, a + h[:, a:b].argmax(1), f), back[:, :FILTERS])
            outer = np.r_[0:a, b : h.shape[1]]
            np.add.at(grow, (n, outer[h[:, outer].argmax(1)], f), back[:, 2 * FILTERS : 3 * FILTERS])
            grow *= h > 0
            to_letters = (grow @ net.filters.T).reshape(len(batch), h.shape[1], WIDTH, DEPTH)
            letters = np.zeros_like(net.letters)
            for k in range(WIDTH):
                np.add.at(letters, codes[batch][:, k : k + h.shape[1]], to_letters[:, :, k])
            slopes = [letters, np.tensordot(cuts, grow, ((0, 1), (0, 1))), grow.sum((0, 1)), pooled.T @ error]
            steps += 1
            for w, g, m, v in zip(weights, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.999**steps)) + 1e-8)
    return net


def train(findings: Sequence[Finding], least_recall: float = 0.95, rounds: int = 4, seed: int = 1) -> Network:
    """A network with calibrated scores and the highest threshold that keeps ``least_recall`` (0.5 at least)."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(findings))
    rows = [tuple(findings[i][:3]) for i in order]
    y = np.array([findings[i].secret for i in order], float)
    a, b = int(0.6 * len(y)), int(0.8 * len(y))
    net = _trained(_coded(rows[:a]), y[:a], rounds, rng)
    raw = net._layers(_coded(rows[a:b]))[2] @ net.out
    slope, bias = 1.0, 0.0
    for _ in range(200):
        error = 1 / (1 + np.exp(-(slope * raw + bias))) - y[a:b]
        slope, bias = slope - 0.05 * (error * raw).mean(), bias - 0.05 * error.mean()
    net = net._replace(slope=float(slope), bias=float(bias))
    secrets = np.sort(net.scores(rows[b:])[y[b:] == 1])
    return net._replace(threshold=max(0.5, float(secrets[int((1 - least_recall) * len(secrets))])))


@cache
def default_network() -> Network:
    return train(labelled_findings(3_000))


RESULT = StructType().add("spans", SPANS).add("masked", "string")


def secret_finder(network: Network, mask: bool) -> Callable[[Column], Column]:
    """A column function from text to the spans of its secrets and, if ``mask``, the text without them.

    Spans of the patterns always stay; the network scores them too, and adds a span of kind
    ``model`` for each other candidate above its threshold. A null text has no spans.
    """

    @F.pandas_udf(RESULT)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            spans: list[list[Span]] = [pattern_spans(t) if t else [] for t in texts]
            asked = [(i, s) for i, own in enumerate(spans) for s in own]
            for i, t in enumerate(texts):
                if t and _DIGIT.search(t):
                    asked += [
                        (i, (*m.span(), "model")) for m in _CANDIDATE.finditer(t)
                        if _DIGIT.search(m[0]) and _LETTER.search(m[0]) and not overlaps(*m.span(), spans[i])
                    ]
            values = list(texts)
            rows = [(values[i][max(0, a - BEFORE) : a], values[i][a:b], values[i][b : b + AFTER]) for i, (a, b, _) in asked]
            scores = network.scores(rows) if rows else []
            found: list[list[tuple]] = [[] for _ in values]
            for (i, s), score in zip(asked, scores, strict=True):
                if s[2] != "model" or score >= network.threshold:
                    found[i].append((*s, float(score)))
            cleaned = [masked(t, [s[:3] for s in f]) if mask and t else t if mask else None for t, f in zip(values, found, strict=True)]
            yield frame(list(zip(found, cleaned, strict=True)), RESULT.names)

    return find


def without_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a marker; other columns stay as they are."""
    return docs.withColumn(text, secret_finder(default_network(), mask=True)(F.col(text))["masked"])
