"""Shared scratch space for lineage cuts and job state.

Jobs that materialise an intermediate result (a checkpoint, a written
table, a stream's progress) use the folder the cluster names in
``spark.checkpoint.dir``. It must be storage every executor can reach. A
local session without one gets a fresh private temporary folder; a cluster
session without one is a configuration error.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to shared storage before running this job")
        root = tempfile.mkdtemp(prefix="lottomart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the checkpoint root for one job's state."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Later actions read the checkpoint files instead of recomputing the plan,
    and lost executors do not force a recomputation from the raw input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder name under the checkpoint root; what was written there is removed at the end."""
    name = scratch_path(spark, label)
    try:
        yield name
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
