"""Session helpers: UTC time zone and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


#: The folder that intermediate copies go to at present, if they are to be deleted together.
_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all order times are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, ledger batches, snapshots and lineage cuts live
    under it, so every executor and a restarted driver can reach them. Only a
    local session, whose executors share the machine, may leave it unset.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or (jdir.get() if jdir.isDefined() else None)
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="ordersieve-")
    if not root:
        raise ValueError("spark.checkpoint.dir must name a shared folder")
    if jdir.isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return f"{_scratch.get() or work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate copies made inside, once what was computed from them is stored.

    Workers that run without end would otherwise fill the shared folder.
    """
    folder = f"{work_root(spark)}/scratch-{uuid.uuid4().hex}"
    before = _scratch.set(folder)
    try:
        yield
    finally:
        _scratch.reset(before)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the work root and read it back.

    Cuts lineage like a reliable checkpoint but computes the plan only once,
    and the files on the shared folder survive the loss of any executor.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
