"""Checksums of ordered lists that may be longer than one task's memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medsafe.llm.words import frame


def joined_checksums(rows: DataFrame, key: str, place: str, text: str, separator: str = "") -> DataFrame:
    """SHA-256 (lowercase hex) of each key's texts, joined in the order of ``place``: columns ``key`` and ``sha256``.

    The texts of a key pass through one task, because each step of the checksum needs
    the one before it, but the task holds only a batch of them at a time.
    """
    between = separator.encode()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = state = None
        for batch in batches:
            done = []
            for k, t in zip(batch["key"], batch["text"], strict=True):
                if state is None or k != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = k, hashlib.sha256()
                else:
                    state.update(between)
                state.update(t.encode())
            yield frame(done, ["key", "sha256"])
        if state is not None:
            yield frame([(current, state.hexdigest())], ["key", "sha256"])

    kind = rows.schema[key].dataType.simpleString()
    dealt = rows.select(F.col(key).alias("key"), F.col(place).alias("place"), F.col(text).alias("text")).repartition("key")
    found = dealt.sortWithinPartitions("key", "place").mapInPandas(digest, f"key {kind}, sha256 string")
    return found.withColumnRenamed("key", key)


def id_list_checksums(rows: DataFrame, key: str, number: str) -> DataFrame:
    """SHA-256 of each key's numbers in ascending order, written in decimals and joined by commas; nulls don't count.

    Numbers are sorted and joined in ranges, so that a key with very many of them
    reaches the task that makes its checksum as a few long texts.
    """
    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            joined = []
            for k, numbers in batch.groupby("key", sort=False)["number"]:
                joined.append((k, int(numbers.iloc[0]), ",".join(map(str, numbers))))
            yield frame(joined, ["key", "place", "text"])

    kind = rows.schema[key].dataType.simpleString()
    numbers = rows.select(F.col(key).alias("key"), F.col(number).cast("long").alias("number")).where("number is not null")
    dealt = numbers.repartitionByRange("key", "number")
    texts = dealt.sortWithinPartitions("key", "number").mapInPandas(lists, f"key {kind}, place long, text string")
    return joined_checksums(texts, "key", "place", "text", ",").withColumnRenamed("key", key)
