"""Time-bucket rollups of points, with gap filling and newest-first order.

A rollup keeps the points of one measurement inside ``now - lookback < time <= now``,
drops exact repeats, aggregates per series and epoch-aligned bucket, then gives
every series a row for each bucket of the grid ``floor(now - lookback)`` to
``floor(now)``; empty buckets hold NULL.  Filling happens after aggregation: the grid
is generated per series next to its aggregated buckets (see fill_buckets), and
grouping treats NULL tag values as values of their own without a null-safe join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.names import WILDCARD
from fleetlens.functions.time import (
    bucket_start,
    bucket_width,
    floor_instant,
    parse_duration,
    to_utc_literal,
)
from fleetlens.operators.points import tags_key

# Aggregate and extra series tags of each host rollup.
HOST_ROLLUPS: dict[str, tuple[str, tuple[str, ...]]] = {
    "cpu": ("mean", ()),
    "memory": ("mean", ()),
    "filesystem": ("max", ("mount_point", "device_name")),
    "net": ("sum", ()),
    "page": ("sum", ()),
    "process": ("max", ()),
    "interfaces": ("mean", ("interface",)),
}

# Tags that tell the series of one node and field apart, over all host rollups.
SERIES_TAGS = ("mount_point", "device_name", "interface")

_AGGREGATES = {"mean": F.avg, "max": F.max, "sum": F.sum, "min": F.min}

# Aggregate of every measurement on the dashboard, and the columns that tell its series apart.
DASHBOARD_ROLLUPS = {**{m: aggregate for m, (aggregate, _) in HOST_ROLLUPS.items()}, "application": "sum"}
DASHBOARD_SERIES = ["measurement", "node_ip", "instance", *SERIES_TAGS]


def filter_lookback(points: DataFrame, lookback: str, now: dt.datetime) -> DataFrame:
    """Points with ``now - lookback < time <= now``; the lower bound is strict."""
    now = to_utc_literal(now)
    start = now - parse_duration(lookback)
    return points.where((F.col("time") > F.lit(start)) & (F.col("time") <= F.lit(now)))


def filter_keys(df: DataFrame, wildcard: bool = True, **keys: str | None) -> DataFrame:
    """Equality on key columns; with ``wildcard`` the value ``all`` drops that predicate."""
    for column, value in keys.items():
        if value is None:
            continue
        if wildcard and value == WILDCARD:
            continue
        df = df.where(F.col(column) == F.lit(value))
    return df


def bucket_grid(lookback: str, now: dt.datetime) -> tuple[dt.datetime, dt.datetime, dt.timedelta]:
    """First and last bucket start and the width of a rollup over ``lookback``."""
    now = to_utc_literal(now)
    width = parse_duration(bucket_width(lookback))
    first = floor_instant(now - parse_duration(lookback), width)
    last = floor_instant(now, width)
    return first, last, width


def _interval(width: dt.timedelta) -> Column:
    return F.expr(f"INTERVAL {int(width.total_seconds())} SECONDS")


def fill_buckets(agg: DataFrame, series_cols: list[str], first: dt.datetime,
                 last: dt.datetime, width: dt.timedelta) -> DataFrame:
    """One row per series and grid bucket, ordered by series then newest bucket first.

    Only the aggregated (non-empty) rows are shuffled and sorted: they are
    range-partitioned by series, so partitions follow series order.  Each row then
    emits its own bucket and the empty ones down to its older neighbour, and the
    newest row also those above it.  The filled output, usually far larger than the
    aggregate, is born in order, and its cost grows with its rows alone.
    """
    newest_first = Window.partitionBy(*series_cols).orderBy(F.col("bucket").desc())
    newer, older = F.lag("bucket").over(newest_first), F.lead("bucket").over(newest_first)
    gaps = agg.repartitionByRange(*[F.col(c).asc_nulls_first() for c in series_cols]).select(
        *series_cols, "value", F.col("bucket").alias("_own"),
        F.when(newer.isNull(), F.lit(last)).otherwise(F.col("bucket")).alias("_from"),
        F.coalesce(older + _interval(width), F.lit(first)).alias("_to"))
    grid = gaps.select(*series_cols, "value", "_own",
                       F.explode(F.sequence("_from", "_to", _interval(-width))).alias("bucket"))
    return grid.select(*series_cols, "bucket",
                       F.when(F.col("bucket") == F.col("_own"), F.col("value")).cast("double").alias("value"))


def _series_order(series_cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in series_cols] + [F.col("bucket").desc()]


def order_series(df: DataFrame, series_cols: list[str]) -> DataFrame:
    """Series ascending (NULL first), newest bucket first within each series."""
    return df.orderBy(*_series_order(series_cols))


def rollup(points: DataFrame, series_cols: list[str], aggregate: str, lookback: str,
           now: dt.datetime, extra_tags: tuple[str, ...] = (), fill: bool = True,
           dedupe: bool = True, per_node: bool | None = None) -> DataFrame:
    """Aggregate points per series and bucket over ``lookback``; see the module doc.

    Exact repeats count once: every point column is compared, the tag map by its
    sorted entries.  When each series belongs to one node (``per_node``, the
    default when ``node_ip`` is a series column), a series-bucket holds at most one
    node's samples of one bucket width, so the points are hash-partitioned once by
    series and bucket and both the repeat removal (whose keys include series and
    bucket, functions of the point) and the aggregation reuse that partitioning.
    A series summed across nodes could gather a whole fleet's bucket in one task,
    so there the repeats are removed on the full point identity and the aggregate
    is combined map-side before a small second shuffle.
    """
    if per_node is None:
        per_node = "node_ip" in series_cols
    first, last, width = bucket_grid(lookback, now)
    kept = filter_lookback(points, lookback, now).where(F.col("value").isNotNull())
    rows = kept.select(
        "time", "node_name", "node_ip", "instance", "value",
        tags_key(F.col("tags")).alias("_tags_key"),
        *[F.col("tags")[t].alias(t) for t in extra_tags],
        bucket_start("time", width).alias("bucket"),
    )
    if dedupe:
        keys = ["time", "node_name", "node_ip", "instance", "value", "_tags_key", *extra_tags, "bucket"]
        if per_node:
            rows = rows.repartition(*series_cols, "bucket")
        rows = rows.dropDuplicates(keys)
    agg = (rows.groupBy(*series_cols, "bucket")
           .agg(_AGGREGATES[aggregate]("value").cast("double").alias("value")))
    if fill:
        return fill_buckets(agg, series_cols, first, last, width)
    return order_series(agg.select(*series_cols, "bucket", "value"), series_cols)


def node_rollup(points: DataFrame, measurement: str, lookback: str, now: dt.datetime,
                ip: str | None = None, fill: bool = True) -> DataFrame:
    """Host rollup of one measurement, for one node or (``ip=None``) the whole fleet.

    The aggregate and extra series tags come from HOST_ROLLUPS; any other
    measurement is an error.  With ``ip`` given, ``all`` is a literal address, not a
    wildcard, and the result has no node_ip column.  Points must already be those
    of ``measurement``.
    """
    if measurement not in HOST_ROLLUPS:
        raise ValueError(f"no rollup for measurement {measurement!r}")
    aggregate, extra = HOST_ROLLUPS[measurement]
    series = ["instance", *extra]
    if ip is None:
        series = ["node_ip", *series]
    else:
        points = filter_keys(points, wildcard=False, node_ip=ip)
    return rollup(points, series, aggregate, lookback, now, extra_tags=extra, fill=fill, per_node=True)


def application_rollup(points: DataFrame, ip: str, instance: str, lookback: str,
                       now: dt.datetime, fill: bool = True) -> DataFrame:
    """SUM of application points per counter key and bucket.

    ``ip`` and ``instance`` are each a value or ``all``; ``ip='all'`` adds across
    nodes instead of grouping by node.  Points must be ``application`` points.
    """
    points = filter_keys(points, node_ip=ip, instance=instance)
    return rollup(points, ["instance"], "sum", lookback, now, fill=fill, per_node=ip != WILDCARD)


def downsample(points: DataFrame, lookback: str = "90d") -> DataFrame:
    """All points reduced to the bucket width of ``lookback``, for long-term keeping.

    One row per series and bucket that holds a point, with ``samples``, ``total``,
    ``lowest`` and ``highest``, from which means, sums and extremes of wider buckets
    follow.  Exact repeats count once, points without a value not at all.  A series is
    a measurement, node and field with its mount, device and card, NULL where missing.
    """
    width = parse_duration(bucket_width(lookback))
    tags = [F.col("tags")[t].alias(t) for t in SERIES_TAGS]
    unique = (points.where(F.col("value").isNotNull())
              .select("measurement", "time", "node_name", "node_ip", "instance", "value",
                      tags_key(F.col("tags")).alias("_tags_key"), *tags).distinct())
    return (unique.groupBy("measurement", "node_ip", "instance", *SERIES_TAGS, bucket_start("time", width).alias("bucket"))
            .agg(F.count("*").alias("samples"), F.sum("value").alias("total"),
                 F.min("value").alias("lowest"), F.max("value").alias("highest")))


# ---------------------------------------------------------------- all measurements at once


def _series_tag(tag: str) -> Column:
    """``tag`` of points whose measurement has series that differ by it, NULL on others."""
    owners = [m for m, (_, tags) in HOST_ROLLUPS.items() if tag in tags]
    return F.when(F.col("measurement").isin(owners), F.col("tags")[tag])


def bucket_parts(points: DataFrame, width: dt.timedelta) -> DataFrame:
    """Points of every measurement on the dashboard as ``samples``, ``total`` and ``highest`` per series and bucket.

    Parts of one series and bucket merge into one by adding, adding and taking the greater.
    Points without a value and other measurements give nothing; repeats are the caller's to remove.
    """
    return sum_parts(bucket_values(points, width))


def bucket_values(points: DataFrame, width: dt.timedelta, *others: Column) -> DataFrame:
    """The series, bucket and value of each point that counts on the dashboard, and ``others`` of its columns."""
    counted = points.where(F.col("measurement").isin(list(DASHBOARD_ROLLUPS)) & F.col("value").isNotNull())
    return counted.select("measurement", "node_ip", "instance", *[_series_tag(t).alias(t) for t in SERIES_TAGS],
                          bucket_start("time", width).alias("bucket"), "value", *others)


def sum_parts(values: DataFrame, *others: str) -> DataFrame:
    """Rows of ``bucket_values`` as parts; ``others`` are columns that the bucket determines."""
    return (values.groupBy(*others, *DASHBOARD_SERIES, "bucket")
            .agg(F.count("*").alias("samples"), F.sum("value").alias("total"), F.max("value").alias("highest")))


def merge_parts(parts: DataFrame) -> DataFrame:
    """One row per series and bucket from the parts that several runs of ``bucket_parts`` gave."""
    return parts.groupBy(*DASHBOARD_SERIES, "bucket").agg(
        F.sum("samples").alias("samples"), F.sum("total").alias("total"), F.max("highest").alias("highest"))


def part_values(parts: DataFrame) -> DataFrame:
    """Merged parts as ``value``: the mean, greatest or sum, as DASHBOARD_ROLLUPS names for the measurement."""
    def using(aggregate: str) -> Column:
        return F.col("measurement").isin([m for m, a in DASHBOARD_ROLLUPS.items() if a == aggregate])

    value = (F.when(using("mean"), F.col("total") / F.col("samples")).when(using("max"), F.col("highest"))
             .otherwise(F.col("total")))
    return parts.select(*DASHBOARD_SERIES, "bucket", value.alias("value"))


def dashboard_rollup(points: DataFrame, lookback: str, now: dt.datetime) -> DataFrame:
    """Filled rollups of every node and measurement over ``lookback`` from one scan and one grouping.

    ``points`` hold no repeats.  Series and order are those of the single rollups (see ``rollup``), with
    NULL in the tag columns by which a measurement's series do not differ.
    """
    first, last, width = bucket_grid(lookback, now)
    values = part_values(bucket_parts(filter_lookback(points, lookback, now), width))
    return fill_buckets(values, DASHBOARD_SERIES, first, last, width)


def module_rollup(modules: DataFrame, points: DataFrame, lookback: str, now: dt.datetime) -> DataFrame:
    """Filled counter totals of every catalog module, for each application counter that it lists.

    Each counter is summed over the fleet once, however many modules list it, and joined to them after
    that.  A counter that a module lists twice counts once; one without a point in ``lookback`` gives
    no rows.  ``points`` must be ``application`` points; names match exactly.
    """
    listed = modules.select("project", "service", "module", F.explode(F.array_distinct("instances")).alias("instance"))
    totals = application_rollup(points, WILDCARD, WILDCARD, lookback, now)
    return listed.join(totals, "instance").select("project", "service", "module", "instance", "bucket", "value")
