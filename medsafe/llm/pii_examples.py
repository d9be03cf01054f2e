"""A small labelled table for personal data, made by rule; all numbers and addresses are invented."""

from __future__ import annotations

import random

LABELS = ("other", "email", "ip", "card", "phone")
Sentence = list[tuple[str, str]]

_FILLERS = "and the of is in call me at write to from paid with server answered on for by der die und de la que en le".split()


def _with_check_digit(digits: str) -> str:
    """The digits and one more, so that the number passes the checksum of payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits))]
    return digits + str(-sum(doubled) % 10)


def labelled_sentences(n: int = 600, seed: int = 3) -> list[Sentence]:
    """``n`` short sentences of (token, label); most hold one entity or a harmless number."""
    r = random.Random(seed)

    def digits(k: int) -> str:
        return "".join(r.choices("0123456789", k=k))

    def word() -> str:
        return "".join(r.choices("an er in on re st th ti or le de la ou es ar".split(), k=r.randint(1, 4)))

    makers = {
        "email": lambda: f"{word()}{r.choice(('.', '_', ''))}{digits(r.randint(0, 2))}@{word()}{r.choice(('', digits(1)))}.{word()}.{r.choice(('com', 'org', 'de'))}",
        "ip": lambda: ".".join(str(r.randrange(256)) for _ in range(4)),
        "card": lambda: r.choice((str, lambda c: " ".join(c[i : i + 4] for i in range(0, 16, 4))))(_with_check_digit(digits(15))),
        "phone": lambda: r.choice((f"+{r.randint(1, 99)} ({digits(3)}) {digits(3)}-{digits(4)}", f"+{digits(2)} {digits(3)} {digits(7)}", f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}")),
        "other": lambda: r.choice((
            f"20{digits(2)}", f"{digits(1)}.{digits(1)}.", f"{digits(2)}%", f"{digits(12)}{word()}", f"{word()}{digits(1)}", f"{r.randint(1, 12)}:{digits(2)}", digits(13), f"{digits(2)}.{digits(2)}.20{digits(2)}", f"v{digits(1)}.{digits(2)}.{digits(1)}", r.randbytes(12).hex(), f'"{r.randbytes(20).hex()}"', f'"{r.randbytes(20).hex()}"',
        )),
    }
    out = []
    for i in range(n):
        label = LABELS[i % len(LABELS)]
        prose = lambda: [(r.choice((r.choice(_FILLERS), word(), word().capitalize(), word() + r.choice(",."))), "other") for _ in range(r.randint(0, 5))]
        entity = [(t, label) for t in makers[label]().split()]
        if r.random() < 0.3:
            entity[-1] = (entity[-1][0] + r.choice(".,;"), label)
        out.append([*prose(), *entity, *prose()] if r.random() < 0.95 else prose() or entity)
    return out
