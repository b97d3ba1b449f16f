"""Spark session defaults and the shared work folder.

Jobs that write tables (syncs, form batches, streams) write below the folder
the cluster names in ``spark.checkpoint.dir``, which must be shared storage on
a real cluster.  Only when the setting is unset, as in local tests, a fresh
folder is made for the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: adaptive execution re-plans joins from
# runtime sizes (broadcast only what turns out small, split skewed partitions)
# and no result may depend on the session time zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.legacy.javaCharsets": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "learnlytics", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    The master and the number of shuffle partitions stay as the job was
    launched with them unless they are given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a session on one machine gets a fresh local one if none is set."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and (not context.master.startswith("local") or context.master.startswith("local-cluster")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="learnlytics-"))
    return context.getCheckpointDir()


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
