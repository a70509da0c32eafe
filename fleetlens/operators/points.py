"""Records to points: one point per field, with the field name as ``instance``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators.shape import HOST_INPUTS, IDENTITY_TAGS, sample_columns
from fleetlens.session import tasks_for

# Removing repeats and sorting for a partitioned write takes over 1 KB of a task's memory for each point.
POINTS_PER_TASK = 250_000

# Tags that become columns of a point rather than entries of its tag map.
POINT_TAG_COLUMNS = ("node_name", "node_ip", "instance")


def point_tags(tag: Column) -> Column:
    """The tag map of a point: tags other than node_name, node_ip and instance.

    A record's ``instance`` tag (the card of a net record) would be overwritten by
    the field name, so it moves to ``interface``.
    """
    tag = F.coalesce(tag, F.create_map().cast(schemas.TAGS))
    rest = F.map_filter(tag, lambda k, v: ~k.isin(*POINT_TAG_COLUMNS))
    without_interface = F.map_filter(rest, lambda k, v: k != F.lit("interface"))
    moved = F.map_concat(without_interface, F.create_map(F.lit("interface"), tag["instance"]))
    return F.when(tag["instance"].isNotNull(), moved).otherwise(rest)


def records_to_points(records: DataFrame) -> DataFrame:
    """One point per field entry of each record (an empty field map gives none)."""
    exploded = records.select(
        "measurement",
        F.col("time").cast("timestamp").alias("time"),
        F.col("tag")["node_name"].alias("node_name"),
        F.col("tag")["node_ip"].alias("node_ip"),
        point_tags(F.col("tag")).alias("tags"),
        F.explode("field").alias("instance", "value"),
    )
    return exploded.select(*schemas.POINT_COLUMNS)


def tags_key(tags: Column) -> Column:
    """A comparable, hashable form of a tag map (maps cannot be grouped on)."""
    return F.array_sort(F.map_entries(tags))


def by_time_range(points: DataFrame, *leading: str) -> DataFrame:
    """Range-partition points by ``leading`` columns, time and node.

    Each task then holds a contiguous stretch of time, so a write partitioned by
    measurement and date opens few folders per task, and the range sampler splits a
    busy day over several tasks instead of giving it to one.  A de-duplication whose
    keys include these columns reuses this partitioning without another shuffle.
    There are more ranges the more points there are, so that the memory of a task stays
    the same; the points are counted for that.
    """
    return points.repartitionByRange(tasks_for(points, POINTS_PER_TASK), *leading, "time", "node_ip")


def distinct_points(points: DataFrame) -> DataFrame:
    """Drop exactly repeated points; the tag map is compared by its sorted entries.

    The shuffle that finds repeats is a range partitioning by measurement and time,
    which also lays the points out for the partitioned points table.
    """
    keyed = by_time_range(points.withColumn("_tags_key", tags_key(F.col("tags"))), "measurement")
    key_cols = [c for c in schemas.POINT_COLUMNS if c != "tags"] + ["_tags_key"]
    return keyed.dropDuplicates(key_cols).drop("_tags_key")


def host_point_rows(samples: DataFrame, measurement: str) -> DataFrame:
    """Points of one host input, before de-duplication, with tags as sorted entries.

    Each measure column gives a point (a NULL measure gives none).  Tags stay an
    array of (key, value) entries in key order, so rows can be compared and hashed
    without a map.  The net card (tag ``instance``) becomes tag ``interface``.
    """
    spec = HOST_INPUTS[measurement]
    cols = sample_columns(measurement)
    missing = [c for c in cols if c not in samples.columns]
    if missing:
        raise ValueError(f"{measurement} samples lack columns {missing}")
    renamed = {t: ("interface" if t == "instance" else t) for t in spec.tags}
    measures = [F.struct(F.lit(f).alias("instance"), F.col(f).cast("double").alias("value"))
                for f in spec.fields]
    measures += [F.struct(F.lit(n).alias("instance"), F.lit(float(v)).alias("value"))
                 for n, v in spec.constant_fields]
    entries = [F.struct(F.lit(renamed[t]).alias("key"), F.col(t).cast("string").alias("value"))
               for t in sorted(spec.tags, key=lambda t: renamed[t])]
    tag_entries = (F.filter(F.array(*entries), lambda e: e["value"].isNotNull()) if entries
                   else F.array().cast("array<struct<key:string,value:string>>"))
    return samples.select(
        F.lit(measurement).alias("measurement"),
        F.col("time").cast("timestamp").alias("time"),
        *IDENTITY_TAGS,
        tag_entries.alias("_tags"),
        F.inline(F.array(*measures)),
    ).where(F.col("value").isNotNull())


def unique_host_points(rows: DataFrame) -> DataFrame:
    """De-duplicate rows of ``host_point_rows`` (one input or a merge) into points."""
    unique = by_time_range(rows, "measurement").dropDuplicates()
    return unique.select("measurement", "time", "node_name", "node_ip", "instance",
                         F.map_from_entries("_tags").alias("tags"), "value")


def host_points(samples: DataFrame, measurement: str) -> DataFrame:
    """Points of one host input straight from its sample table, without repeats.

    Repeats are dropped on scalar columns and the sorted tag entries, so the
    de-duplicating shuffle never hashes a map.
    """
    return unique_host_points(host_point_rows(samples, measurement))


def missing_points(found: DataFrame, stored: DataFrame) -> DataFrame:
    """The points of ``found`` whose series has no value in ``stored`` within the same second.

    Values, node names and other tags are not compared.  Only the measurements and dates in ``found`` are
    read where ``stored`` is partitioned by them.
    """
    def place() -> Column:
        return F.struct("measurement", "node_ip", "instance", *[F.col("tags")[t].alias(t) for t in ("mount_point", "device_name", "interface")],
                        F.date_trunc("second", "time").alias("second"))

    tasks = max(tasks_for(found, POINTS_PER_TASK), tasks_for(stored, POINTS_PER_TASK))
    held = stored.where(F.col("value").isNotNull()).select(place().alias("place")).repartition(tasks, "place").distinct()
    placed = found.withColumn("place", place()).repartition(tasks, "place")
    # Spark would move an anti join to before the repartitioning, and choose the size of its tasks itself.
    joined = placed.join(held.withColumn("held", F.lit(True)), "place", "left")
    return joined.where(F.col("held").isNull()).drop("place", "held")
