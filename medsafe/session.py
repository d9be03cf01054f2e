"""Session helpers: the shared work folder and tables reused while their inputs stay the same."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it, so they survive the loss
    of an executor and cut long lineages. It must be set by the caller.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own temporary folder is shared by every task.
        root = tempfile.mkdtemp(prefix="medsafe-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one output of one run."""
    base = spark.conf.get("medsafe.output.dir", None) or f"{checkpoint_root(spark)}/medsafe"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the shared checkpoint folder (for ``checkpoint()``)."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint in the shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def input_fingerprint(spark: SparkSession, base: str) -> str:
    """Changes whenever a Parquet file below ``base`` is added, removed or rewritten; reads no contents."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).load(base)
        .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h"))
    )
    row = files.agg(F.count(F.lit(1)), F.sum("h")).first()
    return f"{row[0]}-{row[1]}"


_MEMO: dict[tuple[str, str], DataFrame] = {}


def session_memo(spark: SparkSession, name: str, base: str, build) -> DataFrame:
    """Build a table derived from the release ``base`` once per Spark application and reuse it.

    A changed file in the release leads to a new table.
    """
    k = (spark.sparkContext.applicationId, f"{name}:{base}:{input_fingerprint(spark, base)}")
    if k not in _MEMO:
        _MEMO[k] = materialize(build())
    return _MEMO[k]
