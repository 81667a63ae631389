"""Where jobs keep their intermediate and output tables.

Jobs that cut lineage or write outputs without an explicit path use a fresh
folder under the shared checkpoint folder that the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session; the library
never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, with the checkpoint dir set on the context."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_job_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tickforge/{job}-{uuid.uuid4().hex[:12]}"
