"""Session settings and the shared working folder used by jobs."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: event times are UTC instants, AQE re-plans joins and
# coalesces small shuffle partitions, and skewed joins are split at run time.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "fleetlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the job settings; the Spark UI stays off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Zoneless sample times are UTC and dates are UTC dates."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their snapshots and stream checkpoints below it.  Only a local
    session that names none gets a fresh folder of its own; on a cluster the
    setting is required, since a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="fleetlens-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/fleetlens/{job}/{uuid.uuid4().hex}"


def tasks_for(rows: DataFrame, per_task: int) -> int:
    """How many tasks give each about ``per_task`` of the rows at most, and every core something to do.

    Spark merges small shuffle partitions by their compressed size, so that tasks which hold their rows in
    memory would need more and more of it as a table grows.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / per_task))


def cut_lineage(df):
    """Store ``df`` in the shared checkpoint folder and continue from the stored rows.

    The rows are cached first so the reliable checkpoint writes them without
    computing the plan a second time.
    """
    shared_dir(df.sparkSession)
    cached = df.persist()
    stored = cached.checkpoint(eager=True)
    cached.unpersist()
    return stored
