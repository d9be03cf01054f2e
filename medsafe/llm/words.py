"""Splitting whole batches of UTF-8 texts into hashed words, in numpy.

A batch is joined into one buffer, so the cost per word is a few machine operations
instead of a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes joined at once, unless a single text is longer, and bytes hashed at once in any case.
BUFFER_BYTES = 1 << 18


def byte_classes(separators: Sequence[int], lower: bool) -> np.ndarray:
    """A table from byte to byte: 0 for a separator, else the (lower-cased) byte.

    Bytes of characters beyond ASCII never separate words. The line feed must be
    a separator, since it joins the texts of a batch.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255  # a letter like others unless named; no text in UTF-8 has this byte
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of anything but white space.
SPACES = (32, *range(9, 14))
#: Words are runs of digits, letters and characters beyond ASCII.
NON_ALPHANUMERIC = (*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80))


class Words(NamedTuple):
    """Hashed words of some texts; the words of text i are ``hashes[offsets[i]:offsets[i + 1]]``.

    ``starts`` and ``ends`` are byte positions in ``buffer``, where text i begins at ``begins[i]``.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    begins: np.ndarray
    buffer: bytes

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), np.diff(self.offsets))


_POWERS, _INVERSES = (
    np.cumprod(np.r_[np.uint64(1), np.full(BUFFER_BYTES, base, np.uint64)], dtype=np.uint64) for base in (_BASE, _INVERSE)
)


def _sums_before(letters: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The polynomial over all letters before each of the sorted ``places``, computed a stretch at a time."""
    out, before, scale = np.zeros(len(places), np.uint64), np.zeros(1, np.uint64), _POWERS[:1]
    for start in range(0, len(letters), BUFFER_BYTES):
        sums = letters[start : start + BUFFER_BYTES].astype(np.uint64)
        sums *= _POWERS[: len(sums)]
        np.cumsum(sums, out=sums)
        here = slice(*np.searchsorted(places, [start + 1, start + len(sums) + 1]))
        out[here] = before + scale * sums[places[here] - start - 1]
        before, scale = before + scale * sums[-1:], scale * _POWERS[-1:]
    return out


def _inverse_powers(places: np.ndarray) -> np.ndarray:
    """The factor that makes a word's hash independent of its place."""
    whole = places // BUFFER_BYTES
    steps = np.cumprod(np.r_[_INVERSES[:1], np.repeat(_INVERSES[-1:], whole[-1] if len(whole) else 0)], dtype=np.uint64)
    return _INVERSES[places % BUFFER_BYTES] * steps[whole]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def hashed_words(texts: Sequence[bytes | None], classes: np.ndarray) -> Words:
    """Words of the texts by ``classes``; a null text has none."""
    texts = [t or b"" for t in texts]
    buffer = b"\n".join(texts) + b"\n"
    begins = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=begins[1:])
    letters = classes[np.frombuffer(buffer, np.uint8)]
    edges = np.flatnonzero(np.diff(letters != 0, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = mixed((_sums_before(letters, ends) - _sums_before(letters, starts)) * _inverse_powers(starts))
    return Words(hashes, np.searchsorted(starts, begins), starts, ends, begins, buffer)


def buffered(texts: Sequence[bytes | None], most: int = BUFFER_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that fill one buffer of at most ``most`` bytes each."""
    first = size = 0
    for i, t in enumerate(texts):
        if i > first and size + len(t or b"") > most:
            yield first, i
            first, size = i, 0
        size += len(t or b"")
    if first < len(texts):
        yield first, len(texts)


_STEPS = [np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


def combined(parts: Sequence[np.ndarray]) -> np.ndarray:
    """One hash for the hashes at each place of ``parts``, in their order."""
    steps = [_STEPS[i] if i < 3 else _STEPS[i % 3] * np.uint64(2 * i + 1) for i in range(len(parts))]
    return mixed(sum((h * k for h, k in zip(parts[1:], steps[1:], strict=True)), parts[0] * steps[0]))


def word_windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``length`` words inside one text, and the index of its first word."""
    h, owner = words.hashes, words.owners()
    n = len(h) - length + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(owner[:n] == owner[length - 1 :])
    return combined([h[k : k + n] for k in range(length)])[first], first


def three_word_windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of three words inside one text, and the index of its first word."""
    return word_windows(words, 3)


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` doesn't have."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def held_out(doc_id: Column) -> Column:
    """Rows kept apart from all training: a quarter, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def frame(rows: Sequence[Sequence], names: Sequence[str]) -> pd.DataFrame:
    """Rows as plain Python objects, which convert to Arrow alike however many there are."""
    return pd.DataFrame(rows, columns=list(names), dtype=object)
