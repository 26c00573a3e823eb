"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "sitecensus", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with UTC time and adaptive execution; ``conf`` overrides."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The folder for written tables and checkpoints, shared by all machines.

    ``spark.checkpoint.dir`` names it, or else the context's checkpoint
    directory. A session with neither uses a folder in its warehouse; on a
    cluster, one of the three must be on storage that all machines share.
    """
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_work")
    )


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for written tables inside :func:`work_dir`."""
    return os.path.join(work_dir(spark), "sitecensus", *parts, uuid.uuid4().hex)


def named_dir(spark: SparkSession, name: str) -> str:
    """The folder of a table that later runs find again, inside :func:`work_dir`."""
    return os.path.join(work_dir(spark), "sitecensus", "tables", name)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder (see :func:`work_dir`)."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir(spark))
