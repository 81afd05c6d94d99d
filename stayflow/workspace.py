"""Where jobs keep the tables, checkpoints and archives they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session), each run in a fresh sub-folder, so an executor lost
mid-job never strands state on one machine's disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the shared work root for one run of a job."""
    return f"{work_root(spark)}/stayflow/{label}-{uuid.uuid4().hex}"
