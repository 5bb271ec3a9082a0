"""Session helpers: where jobs keep their tables, checkpoints and staging files.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``; it
must be reachable from every executor, so no machine-local path is ever used
there. Only a local-mode session without that setting (tests, a laptop) gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "equitylake.warehouse.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; set one only where it is unset in local mode."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return path
    if not _is_local(spark):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="equitylake-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def warehouse_dir(spark: SparkSession) -> str:
    """Root of the warehouse tables: ``equitylake.warehouse.dir`` if set, else a folder
    under the shared checkpoint folder."""
    path = spark.conf.get(WAREHOUSE_CONF, None)
    if path:
        return path
    return os.path.join(shared_dir(spark), "warehouse")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, empty folder for one run of a job (its private warehouse, staging or
    stream checkpoints); nothing else writes there."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
