"""Session helpers: a tuned builder and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC session time, adaptive execution with
# partition coalescing and skew-join splitting, Arrow for pandas batches.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "inkwell", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.setdefault("spark.driver.memory", "8g")
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared, fault-tolerant
    folder and is used as given.  Only when the session has none (a laptop
    or a test) is a fresh local folder created; on a cluster, executors could
    not read such a folder, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="inkwell-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _output_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.inkwell.outputDir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/inkwell-out"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for job outputs, under ``spark.inkwell.outputDir`` if set,
    else under the shared checkpoint folder."""
    return f"{_output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def settled(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Loops use this rather than ``checkpoint()``: a checkpoint keeps the size
    estimated for its plan, and estimates multiply with every join of a loop
    until they alone take minutes to compute.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_dir(spark: SparkSession, name: str) -> str:
    """The folder of a table that every run of a job adds to."""
    return f"{_output_root(spark)}/{name}"


def stream_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder of a stream over ``source``: the same at every start, so that it resumes."""
    return f"{_output_root(spark)}/{name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Make ``path`` the current output of the job ``name``.

    Earlier outputs stay where they are, so a rerun breaks no reader.
    """
    row = spark.range(1).select(F.lit(name).alias("job"), F.lit(path).alias("path"),
                                F.current_timestamp().alias("published_at"))
    row.coalesce(1).write.mode("append").parquet(f"{_output_root(spark)}/published")


def current_output(spark: SparkSession, name: str) -> str | None:
    """The folder that the last finished run of the job ``name`` published."""
    runs = spark.read.parquet(f"{_output_root(spark)}/published").where(F.col("job") == name)
    return runs.agg(F.max_by("path", "published_at")).first()[0]


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so pure-Python code can open a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``inkwell`` importable in Python workers (``--py-files`` style).

    Python-backed operators (pandas UDFs) call this once per session; it
    zips the installed package and adds it with ``SparkContext.addPyFile``.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import shutil
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = tempfile.mkdtemp(prefix="inkwell-pyfiles-")
    archive = shutil.make_archive(os.path.join(base, "inkwell"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="inkwell")
    sc.addPyFile(archive)
    _SHIPPED.add(key)
