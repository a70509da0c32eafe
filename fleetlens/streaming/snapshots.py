"""Versioned snapshots and idempotent appends for micro-batches.

A micro-batch may run again after a failure.  Snapshot jobs therefore write the
snapshot of batch ``k`` to its own folder ``batch=<k>``, computed from the newest
complete snapshot before ``k``; a replay rewrites the same folder with the same
rows.  Appends to the points table skip points already stored, so a replayed or
repeated batch adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.time import utc_date
from fleetlens.operators.points import tags_key
from fleetlens.sinks.files import read_dated_points, read_points, write_points


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def complete_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of complete snapshots (folders holding ``_SUCCESS``) under ``root``."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("batch="):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def snapshot_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def previous_snapshot(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame:
    """The newest complete snapshot written by a batch before ``batch_id`` (empty if none)."""
    earlier = [b for b in complete_batches(spark, root) if b < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshot_path(root, earlier[-1]))


def latest_snapshot(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest complete snapshot (empty if none)."""
    done = complete_batches(spark, root)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshot_path(root, done[-1]))


def publish_snapshot(table: DataFrame, root: str, batch_id: int) -> None:
    """Write the complete snapshot of one batch; a replay overwrites it with the same rows."""
    table.write.mode("overwrite").parquet(snapshot_path(root, batch_id))


class SnapshotTable:
    """A small table that each batch publishes whole.

    Snapshots that this run has made go once ``KEPT`` newer ones are there; a restart needs the last two at
    most, and readers have the time of a batch to finish with an older one.
    """

    KEPT = 3

    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark, self.root, self.schema = spark, root, schema
        self._made: list[str] = []

    def before(self, batch_id: int) -> DataFrame:
        return previous_snapshot(self.spark, self.root, batch_id, self.schema)

    def latest(self) -> DataFrame:
        return latest_snapshot(self.spark, self.root, self.schema)

    def publish(self, table: DataFrame, batch_id: int) -> None:
        path = snapshot_path(self.root, batch_id)
        new = not exists(self.spark, path)
        publish_snapshot(table, self.root, batch_id)
        if new:
            self._made.append(path)
        while len(self._made) > self.KEPT:
            fs, folder = _fs(self.spark, self._made.pop(0))
            fs.delete(folder, True)


def append_new_points(points: DataFrame, path: str, measurement: str | None = None) -> None:
    """Append the points not yet stored.

    The stored side is pruned to the measurements and dates the batch touches
    (both are partition columns), then anti-joined on every point column, the tag
    map compared by its sorted entries.  With ``measurement`` given, the batch holds
    only that measurement and is written to its own partition folder, so streams of
    different measurements never share an output folder while they commit.
    """
    spark = points.sparkSession
    keyed = (points.select(*schemas.POINT_COLUMNS)
             .withColumn("_tags_key", tags_key(F.col("tags")))
             .withColumn("date", utc_date("time")))
    key_cols = [c for c in schemas.POINT_COLUMNS if c != "tags"] + ["_tags_key", "date"]
    fresh = keyed.dropDuplicates(key_cols)
    target = path if measurement is None else f"{path}/measurement={measurement}"
    if exists(spark, target):
        stored = read_dated_points(spark, target, measurement)
        touched = fresh.select("measurement", "date").distinct()
        stored = (stored.join(touched, ["measurement", "date"], "left_semi")
                  .withColumn("_tags_key", tags_key(F.col("tags"))))
        on = [fresh[c].eqNullSafe(stored[c]) for c in key_cols]
        fresh = fresh.join(stored, on, "left_anti")
    fresh = fresh.drop("_tags_key")
    if measurement is None:
        write_points(fresh.drop("date"), target)
    else:
        (fresh.drop("measurement").write.mode("append").partitionBy("date").parquet(target))


def stored_points(spark: SparkSession, path: str) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], schemas.POINTS)
    return read_points(spark, path)
