"""One-minute rollups of every measurement, kept current as points arrive.

Each batch adds what its new points give: samples, total and highest value for every series and minute it
touches.  Readers merge these parts, which are far fewer than the points.  So a late point corrects
its own minute, and no batch has to write again what others have written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens import schemas
from fleetlens.functions.time import utc_date
from fleetlens.operators.points import POINTS_PER_TASK, tags_key
from fleetlens.operators.rollups import DASHBOARD_SERIES, bucket_values, merge_parts, part_values, sum_parts
from fleetlens.session import tasks_for
from fleetlens.streaming.dated import dates_of, read_dated, write_dated

WIDTH = dt.timedelta(minutes=1)

_SEEN = T.StructType([T.StructField("point", T.BinaryType())])
_PARTS = T.StructType([*[T.StructField(c, T.StringType()) for c in DASHBOARD_SERIES], T.StructField("bucket", T.TimestampType()),
                       T.StructField("samples", T.LongType()), T.StructField("total", T.DoubleType()), T.StructField("highest", T.DoubleType())])


def identified(points: DataFrame) -> DataFrame:
    """Series, minute, date and value of the points that count, with a digest of all their columns as ``point``."""
    columns = [F.col(c) for c in schemas.POINT_COLUMNS if c not in ("tags", "value")]
    # Adding 0 makes one of the two zeros, which are equal as values.
    whole = F.to_json(F.struct(*columns, tags_key(F.col("tags")).alias("tags"), (F.col("value") + F.lit(0.0)).alias("value")))
    return bucket_values(points, WIDTH, utc_date("time").alias("date"), _short(F.unhex(F.sha2(whole, 256))).alias("point"))


def _short(digest: Column) -> Column:
    """Half of a digest tells points apart as well; it does not compress, and tables may hold whole ones."""
    return F.substring(digest, 1, 16)


def new_points(spark: SparkSession, points: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The points of a batch that neither it nor an earlier one has already, however far apart they arrive.

    A repeat has the date of its first copy, so only the dates of the batch are looked up.  What is left is dealt
    out once, in ranges of dates and series: repeats meet there, so do the points of a minute, and
    each task writes to few dates.
    """
    dates = dates_of(points.select(utc_date("time").alias("date")))
    earlier = read_dated(spark, seen, _SEEN, dates, before=batch_id).select("date", _short(F.col("point")).alias("point"))
    fresh = identified(points).join(earlier, ["date", "point"], "left_anti")
    tasks = tasks_for(points, POINTS_PER_TASK)
    return fresh.repartitionByRange(tasks, "date", "measurement", "node_ip", "instance").distinct()


def run_rollup_stream(spark: SparkSession, points_source: str, root: str, checkpoint: str, available_now: bool = True,
                      wait: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the rollups below ``root`` current from the points landed under ``points_source``."""
    reader = spark.readStream.schema(schemas.POINTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_points(spark, batch, f"{root}/seen", batch_id).persist()
        try:
            write_dated(sum_parts(fresh, "date"), f"{root}/parts", batch_id)
            write_dated(fresh.select("date", "point"), f"{root}/seen", batch_id)
        finally:
            fresh.unpersist()

    writer = reader.parquet(points_source).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    if wait:
        query.awaitTermination()
    return query


def current_rollups(spark: SparkSession, root: str, dates: list[dt.date] | None = None) -> DataFrame:
    """The rollup of each series and minute that has a point, on some dates or all."""
    parts = read_dated(spark, f"{root}/parts", _PARTS, dates)
    return part_values(merge_parts(parts.repartition(tasks_for(parts, POINTS_PER_TASK), *DASHBOARD_SERIES, "bucket")))
