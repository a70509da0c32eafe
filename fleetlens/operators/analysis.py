"""What the points tell over time: unusual readings, disks that fill up, changed systems, and related measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.time import bucket_start, to_utc_literal, utc_date
from fleetlens.operators.points import tags_key
from fleetlens.operators.rollups import HOST_ROLLUPS, SERIES_TAGS, filter_lookback
from fleetlens.session import run_dir
from fleetlens.sinks.files import write_snapshot

# What a heartbeat says of the system that a node runs.
NODE_FACTS = ("host_name", "platform", "os", "os_version", "os_release", "max_cpus", "ncpus", "bitwidth")


def medians(values: DataFrame) -> DataFrame:
    """The exact median of every series of ``values`` (``series``, ``value``, and ``n``, how often the value occurs).

    The median of an even number of values is the mean of the middle two.  Values are range-partitioned,
    so a series of any size is spread over tasks.  Counts per series and partition tell where its middle
    is, and only the partitions that hold it are looked at again.
    """
    spark = values.sparkSession
    placed = write_snapshot(values.groupBy("series", "value").agg(F.sum("n").alias("n"))
                            .repartitionByRange("series", "value").withColumn("part", F.spark_partition_id()),
                            run_dir(spark, "ranked_values"))
    by_part = Window.partitionBy("series").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("series", "part").agg(F.sum("n").alias("n"))
             .select("series", "part", "n", F.coalesce(F.sum("n").over(by_part), F.lit(0)).alias("before"),
                     F.sum("n").over(Window.partitionBy("series")).alias("total"))
             .withColumns({"low": F.floor((F.col("total") + 1) / 2), "high": F.floor((F.col("total") + 2) / 2)})
             .where("before < high AND before + n >= low").drop("n", "total"))
    by_value = Window.partitionBy("series", "part").orderBy("value")
    ranked = placed.join(parts, ["series", "part"]).withColumn("last", F.col("before") + F.sum("n").over(by_value))
    return (ranked.where("last >= low AND last - n < high")
            .groupBy("series").agg(((F.min("value") + F.max("value")) / 2).alias("median")))


def unusual_readings(points: DataFrame, times_spread: float = 6.0) -> DataFrame:
    """Readings further from their series' median than ``times_spread`` times the median of all such distances.

    A series is a measurement, node and field with its mount, device and card, NULL where missing.  Heartbeats and
    points without a value are left out, and readings of equal series, time and value count once.  In a
    series with a spread of 0, every other value than the usual one is unusual.
    """
    columns = ["measurement", "node_ip", "instance", *SERIES_TAGS]
    # As one struct, series compare and join with NULL as a value of its own.
    series = F.struct("measurement", "node_ip", "instance", *[F.col("tags")[t].alias(t) for t in SERIES_TAGS])
    readings = (points.where((F.col("measurement") != "node") & F.col("value").isNotNull())
                .select(series.alias("series"), "time", "value").distinct())
    readings = write_snapshot(readings, run_dir(points.sparkSession, "readings"))
    counts = readings.groupBy("series", "value").agg(F.count("*").alias("n"))
    usual = write_snapshot(medians(counts).withColumnRenamed("median", "usual"), run_dir(points.sparkSession, "usual"))
    distances = counts.join(usual, "series").select("series", F.abs(F.col("value") - F.col("usual")).alias("value"), "n")
    spread = medians(distances).withColumnRenamed("median", "spread")
    return (readings.join(usual.join(spread, "series"), "series")
            .where(F.abs(F.col("value") - F.col("usual")) > times_spread * F.col("spread"))
            .select(*[F.col("series")[c].alias(c) for c in columns], "time", "value", "usual", "spread"))


def disk_forecast(points: DataFrame, lookback: str, now: dt.datetime) -> DataFrame:
    """For each mount its free bytes, their change in a day, and the days from ``now`` until none are left.

    The change is the slope of the least-squares line through the readings of ``lookback``: 0 if it is below one
    byte either way, and NULL if all readings share one time.  ``days_left`` is 0 if the line is at
    nothing already, and NULL where free space does not shrink.  Of readings that share the newest time the least
    is ``available``.  Points must be ``filesystem`` points; repeated readings count once.
    """
    micros = int(to_utc_literal(now).timestamp()) * 1_000_000
    mount = ["node_ip", "mount_point", "device_name"]
    readings = (filter_lookback(points, lookback, now).where((F.col("instance") == "available") & F.col("value").isNotNull())
                .select("node_ip", *[F.col("tags")[t].alias(t) for t in mount[1:]], "time", "value").distinct()
                .withColumn("day", (F.unix_micros("time") - micros) / 86_400_000_000))
    lines = readings.groupBy(*mount).agg(
        F.max_by("value", F.struct("time", -F.col("value"))).alias("available"),
        F.when(F.min("time") < F.max("time"), F.regr_slope("value", "day")).alias("slope"),
        F.regr_intercept("value", "day").alias("at_now"))
    per_day = F.when(F.abs("slope") < 1, 0.0).otherwise(F.col("slope"))
    left = F.when(F.col("per_day") < 0, F.greatest(F.lit(0.0), -F.col("at_now") / F.col("per_day")))
    return lines.withColumn("per_day", per_day).select(*mount, "available", "per_day", left.alias("days_left"))


def node_history(points: DataFrame) -> DataFrame:
    """The periods in which a node's heartbeats told the same facts, each up to the first heartbeat that tells others.

    ``valid_to`` is NULL for the last period.  Of heartbeats at the same time that with the greatest facts counts.
    Changes are found within each day first, so that only these and each day's first heartbeat meet per node.
    Points must be ``node`` points; those without an address or tags are left out.
    """
    facts = F.struct(*[F.col("tags")[f].alias(f) for f in NODE_FACTS])
    beats = (points.where((F.col("node_ip") != "") & F.col("tags").isNotNull())
             .groupBy("node_ip", "time").agg(F.max(facts).alias("facts")).withColumn("date", utc_date("time")))

    def changes(rows: DataFrame, *keys: str) -> DataFrame:
        before = F.lag("facts").over(Window.partitionBy(*keys).orderBy("time"))
        return rows.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("facts"))).drop("before")

    periods = changes(changes(beats, "node_ip", "date"), "node_ip")
    following = F.lead("time").over(Window.partitionBy("node_ip").orderBy("time"))
    return periods.select("node_ip", "facts.*", F.col("time").alias("valid_from"), following.alias("valid_to"))


def _hourly(aggregates: dict[str, str]) -> Column:
    """The value of a measurement's points in an hour, by the aggregate that ``aggregates`` names for it."""
    def using(name: str) -> Column:
        return F.col("measurement").isin([m for m, a in aggregates.items() if a == name])

    return F.when(using("mean"), F.avg("value")).when(using("max"), F.max("value")).otherwise(F.sum("value"))


def counter_correlations(points: DataFrame) -> DataFrame:
    """How each host measure moves with each application counter, over the hours of all nodes that have both.

    Counters are summed per node and hour; host measures use the aggregate of their rollup, all mounts or cards
    together.  Returns the number of ``pairs`` of values and their Pearson ``correlation``, to six
    decimals, NULL where either value never changes.  Exact repeats count once.

    What is joined are hourly values, one for each counter and measure of a node, not points.
    """
    aggregates = {m: a for m, (a, _) in HOST_ROLLUPS.items()} | {"application": "sum"}
    unique = (points.where(F.col("measurement").isin(list(aggregates)) & F.col("value").isNotNull() & (F.col("node_ip") != ""))
              .withColumn("tags", tags_key(F.col("tags"))).select(*schemas.POINT_COLUMNS).distinct())
    hourly = write_snapshot(
        unique.groupBy("measurement", "instance", "node_ip", bucket_start("time", dt.timedelta(hours=1)).alias("hour"))
        .agg(_hourly(aggregates).alias("value")), run_dir(points.sparkSession, "hourly"))
    counters = hourly.where("measurement = 'application'").select("node_ip", "hour", F.col("instance").alias("counter"), F.col("value").alias("total"))
    both = hourly.where("measurement != 'application'").join(counters, ["node_ip", "hour"])
    # Means of equal readings may differ in their last digits.
    changes = [F.min(F.round(c, 9)) < F.max(F.round(c, 9)) for c in ("value", "total")]
    correlation = F.try_divide(F.covar_pop("value", "total"), F.stddev_pop("value") * F.stddev_pop("total"))
    return both.groupBy("counter", "measurement", "instance").agg(
        F.count("*").alias("pairs"), F.when(changes[0] & changes[1], F.round(correlation, 6)).alias("correlation"))
