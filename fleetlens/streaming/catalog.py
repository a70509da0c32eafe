"""The project, service and module catalog, kept current as changes to it arrive in any order.

What a change does depends on the changes to its own project and on deletes of all projects alone.  So a batch
replays the changes of the projects that it names, and the rest of the catalog stays as it was.  Only a
delete that names all projects makes every project replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens import schemas
from fleetlens.functions.names import WILDCARD
from fleetlens.operators.replay import replay_catalog
from fleetlens.streaming.snapshots import SnapshotTable, exists

# Changes are stored in so many parts by project, so that a batch reads only those of its projects.
PARTS = 64

CATALOG = T.StructType([T.StructField("level", T.StringType()), *schemas.MODULES.fields])
REJECTS = T.StructType([*schemas.REJECTS.fields, T.StructField("project", T.StringType())])
_STORED = T.StructType([*[f for f in schemas.VIEW_CHANGES.fields if f.name != "changed"],
                        T.StructField("part", T.IntegerType()), T.StructField("batch", T.LongType())])


def _part(project: str) -> Column:
    return F.pmod(F.xxhash64(project), F.lit(PARTS)).cast("int")


def store_changes(batch: DataFrame, root: str, batch_id: int) -> None:
    """Keep a batch's changes; a batch that runs again replaces its own."""
    rows = batch.select(*[c for c in _STORED.fieldNames() if c not in ("part", "batch", "project")], F.coalesce("project", F.lit("")).alias("project"))
    (rows.withColumns({"part": _part("project"), "batch": F.lit(batch_id).cast("long")}).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("part", "batch").parquet(root))


def stored_changes(spark: SparkSession, root: str, upto: int, parts: list[int] | None = None) -> DataFrame:
    """The changes of batches up to ``upto``, of some parts or all; one that was delivered twice counts once."""
    folders = [f for f in ([root] if parts is None else [f"{root}/part={p}" for p in parts]) if exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], _STORED)
    rows = spark.read.schema(_STORED).option("basePath", root).parquet(*folders)
    return rows.where(F.col("batch") <= F.lit(upto)).dropDuplicates(["seq"])


def run_catalog_stream(spark: SparkSession, changes_source: str, root: str, checkpoint: str, available_now: bool = True,
                       wait: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the catalog and the report of rejected changes below ``root`` current from the changes landed under a folder.

    ``seq`` alone orders changes: one that arrives late has the effect that it would have had in its place.
    Every batch publishes a complete catalog and report (see ``current_catalog``, ``current_rejects``).
    """
    catalog, rejects = SnapshotTable(spark, f"{root}/catalog", CATALOG), SnapshotTable(spark, f"{root}/rejects", REJECTS)
    reader = spark.readStream.schema(schemas.VIEW_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log = f"{root}/changes"
        store_changes(batch, log, batch_id)
        everything = (F.col("op") == F.lit("delete")) & (F.col("project") == F.lit(WILDCARD))
        if not batch.where(everything).isEmpty():
            affected = stored_changes(spark, log, batch_id)
            kept_catalog, kept_rejects = (t.before(batch_id).where(F.lit(False)) for t in (catalog, rejects))
        else:
            # Changes that name all projects matter to each of them.
            named = batch.select(F.coalesce("project", F.lit("")).alias("project")).union(spark.createDataFrame([(WILDCARD,)], schemas.PROJECTS)).distinct()
            parts = [r["part"] for r in named.select(_part("project").alias("part")).distinct().collect()]
            affected = stored_changes(spark, log, batch_id, parts).join(named, "project", "left_semi")
            kept_catalog, kept_rejects = (t.before(batch_id).join(named, "project", "left_anti") for t in (catalog, rejects))
        replayed = replay_catalog(affected)
        found = replayed.rejects.join(affected.select("seq", "project"), "seq")
        catalog.publish(kept_catalog.select(*CATALOG.names).unionByName(replayed.catalog), batch_id)
        rejects.publish(kept_rejects.select(*REJECTS.names).unionByName(found), batch_id)

    writer = reader.parquet(changes_source).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    if wait:
        query.awaitTermination()
    return query


def current_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog after the newest batch: level, names (NULL below the level) and instances of modules."""
    return SnapshotTable(spark, f"{root}/catalog", CATALOG).latest()


def current_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The changes that have no effect so far, with the reason."""
    return SnapshotTable(spark, f"{root}/rejects", REJECTS).latest().select("seq", "reason")
