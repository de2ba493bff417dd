"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a quality job relies on: UTC timestamps, adaptive execution and
# skew handling for the frequency shuffles, no row-at-a-time Python.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "assay",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings above; a cluster launcher passes its own master."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_beside(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session beside ``spark`` with other ``settings``.

    It shares the cluster and takes over all other settings; ``spark`` keeps its own.
    """
    other = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if other.conf.get(key, None) != value:
            other.conf.set(key, value)
    for key, value in settings.items():
        other.conf.set(key, value)
    return other


def lenient_session(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` in which a malformed value casts to null instead of failing the job."""
    return session_beside(spark, {"spark.sql.ansi.enabled": "false"})


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep state, history and lineage cuts there, so on a cluster the
    folder must be visible to every executor (HDFS, S3, a shared mount) and an
    unset setting is an error.  Only a ``local`` master, whose executors all
    run in one process on one machine, gets a fresh temporary folder when the
    setting is unset; it is then set on the session so later jobs reuse it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="assay-checkpoint-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for durable job outputs."""
    return "/".join([checkpoint_root(spark), "assay", *parts])


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return work_path(spark, job, f"{stamp}-{uuid.uuid4().hex[:12]}")
