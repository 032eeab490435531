"""Session-level settings the jobs rely on.

Jobs that cut lineage or write intermediate tables use the shared folder the
cluster names in ``spark.checkpoint.dir``; they never pick a machine-local
temporary folder themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs at any scale: adaptive execution re-plans joins
# from runtime sizes, splits skewed partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; also registers it for checkpoint()."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/pairlens/{name}-{uuid.uuid4().hex[:12]}"


def default_partitions(spark: SparkSession) -> int:
    return max(int(spark.sparkContext.defaultParallelism), 1)
