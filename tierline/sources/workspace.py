"""Where jobs keep the layers, checkpoints and state they write.

Jobs write into the shared folder that the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh temporary folder, and the setting is then filled in for the session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tierline.sources import storage

# Tells Spark to delete a query's shuffle files when the query ends, not when the driver next collects garbage.
DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Work folders made for local sessions without spark.checkpoint.dir, per application.
_LOCAL_ROOTS: dict[str, str] = {}

# The folders that ``stored`` made for the innermost ``stored_result`` under way.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def scratch_root(spark: SparkSession) -> str:
    """The shared work folder of the session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder that every executor can reach")
        root = _LOCAL_ROOTS.get(spark.sparkContext.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="tierline-")
            _LOCAL_ROOTS[spark.sparkContext.applicationId] = root
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the work folder for one run of a job."""
    return f"{scratch_root(spark)}/tierline/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write the rows as Parquet under the session's shared work folder and read them back.

    This cuts the lineage: a lost executor recomputes nothing before this point,
    and every later use reads the same rows. The shuffle files behind the rows are
    then of no more use and go at once, so that long jobs don't fill the executors' disks.
    For the same reason the files are packed with zstd, which takes a third less for texts than Spark's default.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    if (steps := _steps.get()) is not None:
        steps.append(path)
    before = spark.conf.get(DROP_SHUFFLE_FILES, "false")
    spark.conf.set(DROP_SHUFFLE_FILES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLE_FILES, before)
    return spark.read.schema(df.schema).parquet(path)


def stored_result(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Store the rows that ``build`` returns, then remove the tables that it stored on the way.

    Only the result is left on disk. Tables that ``build`` was given stay, and so do all
    tables if it fails. Nothing else may read the tables that ``build`` stored.
    """
    steps: list[str] = []
    outer = _steps.set(steps)
    try:
        rows = build()
    finally:
        _steps.reset(outer)
    result = stored(rows, label)
    for path in steps:
        storage.remove_folder(rows.sparkSession, path)
    return result
