"""Session settings and shared work folders.

Library code never picks a master and never changes a running session's
settings behind the caller's back; `recommended_conf` lists what the jobs
were tuned with, and `work_dir` finds the shared folder for checkpoints and
intermediate tables.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for.  AQE re-plans joins and coalesces
# shuffle partitions at run time; skew-join splitting protects the joins on
# sender numbers, where one spam sender can hold a large share of all rows.
#
# Partition sizes: scans split at 256 MB and AQE aims shuffle partitions at
# 128 MB, so a task's input fits comfortably in an executor's memory and
# spills instead of failing when a key is hot.  Set
# spark.sql.shuffle.partitions high for the cluster (for example four times
# its cores); AQE merges the small partitions it leaves.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
}


def recommended_conf() -> dict[str, str]:
    """Return the settings the jobs are tuned for, for a session builder."""
    return dict(RECOMMENDED_CONF)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``.  When the setting is
    missing on a local-mode session (tests, a laptop), a private folder is
    made and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    root = tempfile.mkdtemp(prefix="pigeon-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """Name a new, unused folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root}/pigeon-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df, name: str):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor recomputes from the written table,
    not from the start) and computes the data exactly once.  Returns the
    re-read DataFrame and the folder, which the caller may release once a
    later step has replaced it.
    """
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), path


def release(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``materialize`` made earlier in the same run."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)
