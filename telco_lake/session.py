"""Session-level helpers: where jobs stage data, and scoped configuration changes."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for staging and checkpoints (``spark.checkpoint.dir``).

    Jobs stage intermediate tables and keep streaming checkpoints there, never on a machine-local
    path. The setting must be made by whoever builds the session.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = sc.getCheckpointDir()
    if not value and sc.master.startswith("local"):
        # A local session runs on one machine, so a temporary folder is shared by all its tasks.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="telco-lake-"))
        value = sc.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return value.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/telco_lake/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and return the checkpointed frame."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def conf(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Temporarily set session options (dots written as ``__``), restoring them afterwards."""
    names = {k.replace("__", "."): v for k, v in settings.items()}
    previous = {k: spark.conf.get(k, None) for k in names}
    try:
        for k, v in names.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
