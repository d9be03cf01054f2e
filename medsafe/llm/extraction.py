"""Main text of web pages by deducing the template of each host.

The tokens of a page are its boxes (block elements with their names). Tokens that occur equally
often on every page of a host form an equivalence class. Classes that occur once per page on
most pages, nested in each other, are the host's template; the text between them fills its
slots. The innermost template box that still holds nearly all text outside menus, adverts and
other side matter is the slot of the article.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from medsafe.llm.page_tokens import pieces, plain
from medsafe.llm.words import frame, fresh_name

#: A template token stands on this share of a host's pages at least, and its slot holds this share of their text.
MOST_PAGES, MOST_TEXT = 0.8, 0.9
#: Hosts up to which their slots are sent to every task.
BROADCAST_HOSTS = 200_000


def _host(url: str) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1), F.lit("")))


def _boxes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each page and box: how often it occurs, how deep, and the text outside side matter in it."""
    for rows in batches:
        out = []
        for host, page, html in zip(rows["host"], rows["page"], rows["html"], strict=True):
            inside: dict[str, int] = defaultdict(int)
            times: dict[str, set[tuple]] = defaultdict(set)
            last: tuple[str, ...] = ()
            turn = 0
            for text, boxes, side in pieces(html):
                if boxes != last:
                    turn += len(boxes) > len(last)
                    last = boxes
                if side:
                    continue
                size = len(text.strip())
                for depth in range(len(boxes)):
                    path = ">".join(boxes[: depth + 1])
                    inside[path] += size
                    if depth == len(boxes) - 1 and len(boxes) > 0:
                        times[path].add(turn if depth else 0)
            whole = max(inside.values(), default=0)
            out += [(host, page, path, len(times[path]) or 1, path.count(">"), size, whole) for path, size in inside.items()]
        yield frame(out, ["host", "page", "token", "times", "depth", "size", "whole"])


def article_slots(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(host, slot): the box that holds the article on each host, as a path of box names."""
    rows = pages.select(_host(url).alias("host"), F.xxhash64(url, html).alias("page"), F.col(html).alias("html")).where("html is not null")
    seen = rows.mapInPandas(_boxes, "host string, page long, token string, times int, depth int, size long, whole long")
    # a token's occurrence vector over the pages of its host, as a sum of one hash for each page and number of times
    tokens = seen.groupBy("host", "token").agg(
        F.sum(F.xxhash64("page", "times").cast("decimal(38,0)")).alias("vector"),
        F.count("*").alias("pages"), F.max("depth").alias("depth"), F.sum("size").alias("size"), F.sum("whole").alias("whole"),
    )
    hosts = rows.groupBy("host").agg(F.count("*").alias("all_pages"))
    classes = tokens.groupBy("host", "vector").agg(
        F.max("pages").alias("pages"),
        F.max_by("token", "depth").alias("innermost"),
        F.max(F.when(F.col("size") >= MOST_TEXT * F.col("whole"), F.struct("depth", "token"))).alias("slot"),
    )
    template = classes.join(hosts, "host").where((F.col("pages") >= MOST_PAGES * F.col("all_pages")) & F.col("slot").isNotNull())
    return template.groupBy("host").agg(F.max("slot")["token"].alias("slot"))


def slot_text(html: str, slot: str | None) -> str:
    """Text of a page inside ``slot`` without side matter; where the page has no such text, that of its articles or body."""
    found = [p for p in pieces(html) if not p.side]
    if slot:
        depth = slot.count(">") + 1
        if text := plain([p.text for p in found if ">".join(p.boxes[:depth]) == slot]):
            return text
    articles = [p.text for p in found if any(b.split(".")[0] in ("article", "main") for b in p.boxes)]
    return plain(articles) or plain([p.text for p in found])


@F.pandas_udf(StringType())
def _main_text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for pages, slots in batches:
        yield pd.Series([slot_text(h, s) if h else "" for h, s in zip(pages, slots, strict=True)], dtype=object)


def main_texts(pages: DataFrame, url: str = "url", html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in place of its HTML, in column ``name``.

    A null page has an empty text. Pages without a URL share one nameless host. If the name is
    taken, the column gets an underscore.
    """
    slots = article_slots(pages, url, html).cache()
    few = slots.count() <= BROADCAST_HOSTS
    host, slot = fresh_name(pages, "host_of_page"), fresh_name(pages, "slot_of_page")
    named = slots.select(F.col("host").alias(host), F.col("slot").alias(slot))
    joined = pages.withColumn(host, _host(url)).join(F.broadcast(named) if few else named, host, "left")
    text = fresh_name(pages.drop(html), name)
    return joined.withColumn(text, _main_text(html, slot)).drop(host, slot, *([html] if html != text else []))
