"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings for grading jobs: adaptive execution (coalescing, skew joins, runtime
# broadcast of small sides), UTC timestamps and the ANSI semantics the
# operators rely on for decimal overflow.
JOB_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "markbook", **conf: str) -> SparkSession:
    """A session with :data:`JOB_CONF` applied; extra settings override it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, streaming checkpoints and outputs
    under it. Where it is unset, a local session gets a new folder under its warehouse. On a cluster
    that is an error, as executors might not share the warehouse's folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(os.path.join(spark.conf.get("spark.sql.warehouse.dir"), f"_work-{uuid.uuid4().hex}"))
        return spark.sparkContext.getCheckpointDir()
    return configured


def new_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder, for one run's output."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex}")
