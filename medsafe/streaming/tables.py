"""Streaming sources and an idempotent upsert sink for micro-batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from medsafe.session import checkpoint_root, materialize
from medsafe.sources.tables import SCHEMAS

# Hash buckets of an upserted table: a micro-batch rewrites only the buckets it touches.
UPSERT_BUCKETS = 16
# Files of a stored table per micro-batch: all of them are there, and each batch rewrites the buckets it touches.
STORED_FILES = 64


def stream_table(spark: SparkSession, folder: str, name: str, pattern: str | None = None,
                 max_files: int = 1) -> DataFrame:
    """Stream table ``name`` stored below ``folder``, as one Parquet file or a folder of them.

    With ``pattern``, stream the files of that name arriving in ``folder`` instead, ``max_files`` per trigger.
    """
    reader = spark.readStream
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    if pattern:
        return reader.option("maxFilesPerTrigger", max_files).option("pathGlobFilter", pattern).parquet(folder)
    # A stream from a single file must name it by a glob.
    return reader.option("maxFilesPerTrigger", STORED_FILES).parquet(f"{folder.rstrip('/')}/{{{name}}}.parquet")


def stream_paths(spark: SparkSession, name: str, out: str | None = None) -> tuple[str, str]:
    """(result table, checkpoint) folders of one streaming job below the shared root."""
    root = out or f"{checkpoint_root(spark)}/medsafe/streams/{name}"
    return f"{root}/table", f"{root}/checkpoint"


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def upsert(batch: DataFrame, path: str, keys: list[str], buckets: int = UPSERT_BUCKETS) -> None:
    """Replace the rows of ``path`` whose keys appear in ``batch`` by the batch rows.

    The table is partitioned by a hash bucket of the keys; only touched buckets
    are read and rewritten (dynamic partition overwrite). Replaying a batch
    writes the same rows again, so the sink is idempotent.
    """
    spark = batch.sparkSession
    b = batch.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    b = materialize(b)
    old = read_or_none(spark, path)
    if old is None:
        b.write.mode("overwrite").partitionBy("_bucket").parquet(path)
        return
    touched = [r["_bucket"] for r in b.select("_bucket").distinct().collect()]  # at most ``buckets``
    if not touched:
        return
    old = old.where(F.col("_bucket").isin(touched))
    cond = reduce(lambda a, c: a & c, [old[k].eqNullSafe(b[k]) for k in keys])
    kept = old.join(b.select(*keys), cond, "left_anti")
    merged = materialize(kept.unionByName(b.select(*old.columns)))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(path)


def run_available(query) -> None:
    """Block until a trigger(availableNow=True) query has processed all input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
