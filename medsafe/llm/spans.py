"""Spans of a text found by several detectors: (start, end, kind), in code points, end exclusive."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql.types import ArrayType, StructType

Span = tuple[int, int, str]

SPANS = ArrayType(StructType().add("start", "long").add("end", "long").add("kind", "string").add("score", "double"))


def listed(spans: Iterable[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` of all spans by start, then in the order of ``kinds``."""
    return ",".join(f"{k}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], kinds.index(s[2]), s[1])))


def checksum(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def overlaps(a: int, b: int, spans: Iterable[Span]) -> bool:
    return any(a < end and start < b for start, end, _ in spans)


def masked(text: str, spans: Iterable[Span]) -> str:
    """The text with a marker such as ``<hex>`` in place of each group of overlapping spans."""
    parts, at = [], 0
    for a, b, kind in sorted(spans):
        if a >= at:
            parts += [text[at:a], f"<{kind}>"]
        at = max(at, b)
    return "".join([*parts, text[at:]])
