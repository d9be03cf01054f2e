"""Labelled findings for secret detection, made by rule: no real credential is among them."""

from __future__ import annotations

import base64
import random
from typing import NamedTuple


class Finding(NamedTuple):
    before: str
    candidate: str
    after: str
    secret: bool


_SYLLABLES = "an er in on re st th ti or le de la ou es ar co ver be ung ment que".split()
_HINTS = ("key = ", "api_key: ", "secret=", "token = \"", "Authorization: Bearer ", "export TOKEN=", "credentials ", "private key ", "signed with ")


def _word(r: random.Random) -> str:
    return "".join(r.choices(_SYLLABLES, k=r.randint(1, 6)))


def _secret(r: random.Random) -> str:
    raw = r.randbytes(r.randint(12, 36))
    kind = r.randrange(5)
    if kind == 0:
        return raw.hex()
    if kind == 1:
        return base64.b64encode(raw).decode()
    if kind == 2:
        return base64.urlsafe_b64encode(raw).decode().strip("=")
    if kind == 3:
        return "".join(r.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=r.randint(16, 32)))
    return r.choice(("gh", "sk", "pk", "xo")) + r.choice("_-") + base64.b32encode(raw).decode().strip("=").lower()


def _harmless(r: random.Random) -> str:
    digits = lambda n: "".join(r.choices("0123456789", k=n))
    return (
        lambda: digits(r.randint(12, 19)),
        lambda: ".".join(str(r.randrange(256)) for _ in range(4)),
        lambda: f"20{digits(2)}-0{r.randint(1, 9)}-1{r.randrange(10)}T1{digits(1)}.{digits(3)}",
        lambda: f"{_word(r)}.{digits(2)}.mail{digits(1)}.{_word(r)}",
        lambda: "/".join([_word(r), _word(r), digits(r.randint(1, 4)), _word(r)]),
        lambda: f"{_word(r)}-{_word(r)}-{digits(r.randint(1, 3))}",
        lambda: f"{_word(r)}{_word(r)}{_word(r)}{digits(r.randint(1, 2))}",
        lambda: f"version-{digits(1)}.{digits(2)}.{digits(1)}-{_word(r)}",
    )[r.randrange(8)]()


def labelled_findings(n: int, seed: int = 7) -> list[Finding]:
    """``n`` findings with their surroundings, half of them secrets."""
    r, found = random.Random(seed), []
    for i in range(n):
        secret = i % 2 == 0
        prose = " ".join(_word(r) for _ in range(4)) + " "
        before = prose + (r.choice(_HINTS) if r.random() < (0.5 if secret else 0.1) else "")
        found.append(Finding(before, _secret(r) if secret else _harmless(r), r.choice(("", "\"", ".", ",")) + " " + _word(r), secret))
    return found
