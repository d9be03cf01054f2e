"""Mixing sources by temperature, under a limit on entropy or repetition.

The token shares of the sources are raised to an exponent between 0 (all sources alike) and
1 (as they are) and normalised. The exponent is found by nested intervals. The weights are
then realised in blocks: every source is cut into blocks, each block has a token budget, and
draws its rows in one random order per pass until the budget is met.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medsafe.llm.words import fresh_name
from medsafe.session import materialize

#: Sources up to which their weights are sent to every task.
BROADCAST_SOURCES = 100_000
#: Tokens of a block: the unit of one task's ordering.
BLOCK_TOKENS = 1_000_000
_STEPS = 16


class Mix(NamedTuple):
    exponent: float
    entropy: float
    most_repeats: float


def _measured(shares: DataFrame, exponents: list[float], budget_share: float) -> list[Mix]:
    """Entropy (nats) and most passes over a source at each exponent, in one pass over the sources."""
    columns: list[Column] = []
    for a in exponents:
        power = F.pow("share", F.lit(a))
        columns += [F.sum(power), F.sum(power * F.log("share")), F.max(power / F.col("share"))]
    row = shares.agg(*columns).first()
    out = []
    for i, a in enumerate(exponents):
        total, weighted, most = row[3 * i : 3 * i + 3]
        out.append(Mix(a, float(math.log(total) - a * weighted / total), budget_share * most / total))
    return out


def solve_exponent(shares: DataFrame, budget_share: float, target_entropy: float | None, most_repeats: float | None) -> Mix:
    """The smallest exponent in [0, 1] whose entropy is at most the target and whose repeats are within the limit.

    If even the untouched shares break a limit, they are used.
    """
    low, high = 0.0, 1.0
    best = None
    for _ in range(6):
        grid = [low + (high - low) * i / _STEPS for i in range(_STEPS + 1)]
        found = _measured(shares, grid, budget_share)
        fits = [
            (target_entropy is None or m.entropy <= target_entropy + 1e-12) and (most_repeats is None or m.most_repeats <= most_repeats + 1e-12)
            for m in found
        ]
        at = next((i for i, ok in enumerate(fits) if ok), _STEPS)
        best = found[at]
        if at == 0:
            break
        low, high = grid[at - 1], grid[at]
    return best


def mixed_sources(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    budget_share: float = 1.0,
    target_entropy: float | None = None,
    most_repeats: float | None = 2.0,
    seed: int = 0,
) -> DataFrame:
    """``docs``, each row as often as the mix draws it, with ``pass``, ``block`` and ``place`` in it.

    The mix has ``budget_share`` times the tokens (words) of all rows. No source is drawn more than
    ``most_repeats`` times over; rows of one source differ by one pass at most. Rows without words
    cost nothing and come with every pass of their block that isn't cut. A null source is a source
    of its own. If a name is taken, the new column gets an underscore.
    """
    tokens, block, place, turn = (fresh_name(docs, c) for c in ("tokens", "block", "place", "pass"))
    s, key, passes, blocks = (fresh_name(docs, c) for c in ("mix_source", "order_key", "passes", "blocks"))
    rows = docs.withColumn(tokens, F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long"))
    sums = materialize(rows.groupBy(F.col(source).alias(s)).agg(F.sum(tokens).alias("total")).where("total > 0"))
    every, n = sums.agg(F.sum("total"), F.count("*")).first()
    if not n:
        return docs.withColumns({c: F.lit(0).cast("long") for c in (turn, block)} | {place: F.lit(0)})
    shares = sums.withColumn("share", F.col("total") / F.lit(every))
    found = solve_exponent(shares, budget_share, target_entropy, most_repeats)
    power = F.pow("share", F.lit(found.exponent))
    whole = shares.agg(F.sum(power)).first()[0]
    quotas = shares.select(
        s,
        (power / F.lit(whole) * F.lit(budget_share) / F.col("share")).alias(passes),
        F.ceil(F.col("total") / BLOCK_TOKENS).alias(blocks),
    )
    quotas = F.broadcast(quotas) if n <= BROADCAST_SOURCES else quotas
    identity = F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if "map" not in kind], F.lit(seed))
    joined = (
        rows.join(quotas, F.col(f"`{source}`").eqNullSafe(F.col(s)), "left")
        .withColumn(key, identity)
        .withColumn(block, F.pmod(F.col(key), F.coalesce(blocks, F.lit(1))))
    )
    order = Window.partitionBy(source, block).orderBy(F.xxhash64(key, F.lit(seed + 1)), key)
    before = F.coalesce(F.sum(tokens).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everything = F.sum(tokens).over(Window.partitionBy(source, block))
    full = F.floor(F.coalesce(passes, F.lit(1.0)))
    # the last, cut pass takes rows while half of the next one still fits its budget
    extra = before + F.col(tokens) / 2 <= (F.coalesce(passes, F.lit(1.0)) - full) * everything
    cut = (F.coalesce(passes, F.lit(1.0)) > full) & extra
    drawn = joined.withColumns({place: F.row_number().over(order), turn: full + F.when(cut, 1).otherwise(0)}).where(F.col(turn) > 0)
    copies = drawn.withColumn(turn, F.explode(F.sequence(F.lit(0).cast("long"), F.col(turn) - 1)))
    return copies.select(*[F.col(f"`{c}`") for c in docs.columns], turn, block, place)
