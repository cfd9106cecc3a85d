"""Where jobs keep the tables they publish and the state they restart from.

Shared storage is named by the cluster in ``spark.checkpoint.dir``; it must be
reachable from every executor, so a lost executor's work can be recomputed or
resumed.  Nothing is kept on a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of the session (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if not conf:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        spark.sparkContext.setCheckpointDir(conf)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, tables_root: str | None = None) -> str:
    """Where ``job`` publishes: its folder under ``tables_root``, which later runs go on from.

    Without a root it is a fresh folder under the shared checkpoint root.
    """
    if tables_root:
        return f"{tables_root.rstrip('/')}/{job}"
    return f"{checkpoint_root(spark)}/dunlin/{job}/{uuid.uuid4().hex}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ended well."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)
