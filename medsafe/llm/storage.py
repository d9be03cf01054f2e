"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from medsafe.session import work_path

_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Send texts to Python by a few megabytes at a time, unless the session sets a size of its own.

    Batches are counted in rows otherwise, and 10,000 long texts fill hundreds of megabytes, several times over.
    """
    own = spark.conf.get(_BATCH, None)
    if own is not None and int(own) < 2**31 - 1:
        yield
        return
    spark.conf.set(_BATCH, str(size))
    try:
        yield
    finally:
        spark.conf.unset(_BATCH)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back: its lineage ends, and every executor can read it again."""
    path = work_path(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
