"""Where jobs keep checkpoints, staging folders and intermediate tables.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``; it
must be visible to every executor, so it is read from the session and never
invented. Only a local-mode session without that setting gets a private
temporary folder (as in tests and one-machine runs).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (set for local sessions when absent)."""
    configured = spark.conf.get(_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF} is not set: jobs need a folder shared by all executors for "
            "checkpoints and intermediate tables"
        )
    local = tempfile.mkdtemp(prefix="quoteflow-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/quoteflow/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from the stored copy.

    Used where a plan would otherwise evaluate an expensive input twice (for
    example counting rows and then numbering them). The copy lives in the
    reliable checkpoint folder, so losing an executor does not recompute it.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


class Storage:
    """The Hadoop file system behind a path (local, HDFS, object stores), for listing and renames."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self.Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path) -> bool:
        """Whether the path exists."""
        return self.fs.exists(self.Path(path) if isinstance(path, str) else path)

    def is_folder(self, path: str) -> bool:
        """Whether the path exists and is a folder."""
        p = self.Path(path)
        return self.fs.exists(p) and self.fs.getFileStatus(p).isDirectory()

    def children(self, path: str) -> list:
        """Status of each entry directly under ``path`` (empty when it does not exist)."""
        p = self.Path(path)
        return list(self.fs.listStatus(p)) if self.fs.exists(p) else []

    def completed(self, path) -> bool:
        """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
        p = self.Path(path) if isinstance(path, str) else path
        return self.fs.exists(self.Path(p, "_SUCCESS"))
