"""Session helpers: where jobs keep their durable intermediate data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder for checkpoints and job output.

    The folder is the one the cluster names in ``spark.checkpoint.dir``, and a
    cluster without one is an error.  In local mode the SQL warehouse folder is
    used then and registered as the checkpoint folder, so that
    ``DataFrame.checkpoint()`` works too.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_catseek"
    sc.setCheckpointDir(fallback)
    return fallback


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/catseek/{job}/run-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
