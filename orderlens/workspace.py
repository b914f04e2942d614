"""Where jobs keep their outputs and state when the caller names no folder.

Jobs that write tables take an explicit output folder.  When none is given,
they use a fresh folder under the cluster's shared checkpoint folder, the
session setting ``spark.checkpoint.dir``: it is reachable from every executor
and survives the loss of any one of them.  Without that setting they fall back
to the session's warehouse folder (``spark.sql.warehouse.dir``), where Spark
itself keeps managed tables, which on a cluster must not be a local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else the warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
        if root and root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            root = None  # on a cluster, a folder of the driver's machine is not shared
    if not root:
        raise RuntimeError("name an output folder explicitly or set spark.checkpoint.dir "
                           "to a shared folder")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/orderlens/{job}/{uuid.uuid4().hex}"
