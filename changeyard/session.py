"""Where jobs keep intermediate tables.

Jobs that write intermediate results (topic folders, state, cut lineage)
put them under the session's ``spark.checkpoint.dir``, which on a cluster
must name a shared folder.  Only a local session without the setting gets a
fresh private folder, set once on the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new one."""
    conf = spark.conf.get(CHECKPOINT_DIR, None)
    if conf:
        return conf
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a shared folder before running this job")
    path = tempfile.mkdtemp(prefix="changeyard-")
    spark.conf.set(CHECKPOINT_DIR, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run of a job, under the checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), purpose, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def finished_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the completely written folders ``batch_id=<n>`` under ``root``, in order."""
    if not path_exists(spark, root):
        return []
    target = spark._jvm.org.apache.hadoop.fs.Path(root)
    names = [s.getPath().getName() for s in target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)]
    ids = [int(n.partition("=")[2]) for n in names if n.startswith("batch_id=")]
    return sorted(i for i in ids if path_exists(spark, f"{root}/batch_id={i}/_SUCCESS"))
