"""Where jobs put the files they write: the cluster's shared checkpoint folder.

Jobs that land pages, write export parts, manifests or ledger rows write under
the folder named by `spark.checkpoint.dir`, which a cluster points at shared
storage. Only a local session without that setting gets a fresh scratch folder,
so a test run never writes into a machine-local folder on a cluster.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output; a local session without one gets a scratch folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bibflow-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A folder no other run uses, under the shared root."""
    return f"{shared_root(spark)}/{kind}/{uuid.uuid4().hex}"


def state_folder(spark: SparkSession, kind: str, tables_dir: str) -> str:
    """The folder under the shared root where a job on these tables keeps its state from call to call."""
    return f"{shared_root(spark)}/{kind}/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:32]}"


def write_step(df: DataFrame, folder: str) -> DataFrame:
    """Write the result of one round of a loop into the folder and read it back.

    A checkpoint would keep the planner's guess of the size, which joins multiply: after some ten rounds the number alone fills the memory.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has written in this run and no longer needs."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
