"""Inventory of nodes, applications and placements, derived from points.

Snapshots are DataFrames; syncs and deletes take a snapshot and return the new one
(plus rejected rows where a request can fail).  Keys are compared exactly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.names import WILDCARD, is_regex, placement_key
from fleetlens.functions.time import parse_duration, server_time, to_utc_literal, utc_date
from fleetlens.operators.rollups import filter_keys, filter_lookback

# Default lookback of the periodic placement sync.
PLACEMENT_LOOKBACK = "1m"


@dataclass
class Applied:
    """A new snapshot and the rejected requests, each with a reason."""

    table: DataFrame
    rejects: DataFrame


def empty(spark, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def _newest(rows: DataFrame, key: str, order_cols: list[str], keep_cols: list[str]) -> DataFrame:
    """Per key, the row greatest by ``order_cols`` (NULL lowest).

    ``max`` over a struct is a partial aggregate: each partition sends one row per
    key to the shuffle, so a key holding a large share of the rows is not a hot spot.
    """
    ordered = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                       *[F.col(c).alias(c) for c in keep_cols])
    best = rows.groupBy(key).agg(F.max(ordered).alias("_best"))
    return best.select(F.col(key), *[F.col("_best")[c].alias(c) for c in keep_cols])


# ---------------------------------------------------------------- nodes

# Tie-break among heartbeats of one node at one time, after time itself.
NODE_TIE_BREAK = ["node_name", "host_name", "platform", "os", "os_version", "os_release",
                  "max_cpus", "ncpus", "bitwidth"]


def heartbeat_rows(points: DataFrame) -> DataFrame:
    """Node points as rows of the nodes table (attributes from the tag map)."""
    hb = points.where(F.col("measurement") == F.lit("node"))
    return hb.select(
        "node_name", "node_ip",
        *[F.col("tags")[a].alias(a) for a in schemas.NODE_ATTRIBUTES],
        F.col("time").cast("timestamp").alias("time"),
    )


def newest_nodes(rows: DataFrame) -> DataFrame:
    """Per node_ip, the newest row; ties go to the greatest attributes, NULL lowest."""
    others = [c for c in schemas.NODE_COLUMNS if c != "node_ip"]
    best = _newest(rows, "node_ip", ["time", *NODE_TIE_BREAK], others)
    return best.select(*schemas.NODE_COLUMNS)


def latest_nodes(points: DataFrame, ip: str = WILDCARD) -> DataFrame:
    """Newest heartbeat of every node (or of one), at any time, as nodes rows."""
    rows = filter_keys(heartbeat_rows(points), node_ip=ip)
    return newest_nodes(rows)


def sync_nodes(nodes: DataFrame, points: DataFrame) -> Applied:
    """Upsert the newest heartbeats into ``nodes`` by node_ip.

    Heartbeats with an empty node_ip are rejected.  A stored row is replaced only by
    a newer heartbeat, so replaying old points changes nothing.  Nodes never expire.
    """
    rows = heartbeat_rows(points)
    rejects = rows.where(F.col("node_ip") == F.lit("")).select(
        "node_name", "node_ip", "time", F.lit("empty_ip").alias("reason"))
    candidates = rows.where(F.col("node_ip") != F.lit(""))
    table = newest_nodes(nodes.select(*schemas.NODE_COLUMNS).unionByName(candidates))
    return Applied(table, rejects)


def get_nodes(nodes: DataFrame, ip: str, now: dt.datetime) -> DataFrame:
    """One node or ``all``, with the reply time attached as ``server_time``."""
    if not ip:
        return nodes.where(F.lit(False)).withColumn("server_time", F.lit(None).cast("string"))
    rows = filter_keys(nodes, node_ip=ip)
    return rows.withColumn("server_time", server_time(F.lit(to_utc_literal(now))))


def delete_keys(table: DataFrame, deletes: DataFrame, key: str) -> Applied:
    """Delete rows of a single-key table, in ``seq`` order.

    ``deletes`` has ``seq`` and ``key``.  ``all`` removes every row; another value
    removes the row equal to it.  A value matching no row at that point (never
    present, or removed by an earlier delete) is rejected with ``missing_row``.
    """
    wild = deletes.where(F.col("key") == F.lit(WILDCARD))
    first_wild = wild.select(F.min("seq")).scalar()
    named = deletes.where(F.col("key") != F.lit(WILDCARD))
    first_named = named.groupBy("key").agg(F.min("seq").alias("_first"))
    present = table.select(F.col(key).alias("key")).distinct().withColumn("_present", F.lit(True))
    checked = (named.join(first_named, "key", "left").join(present, "key", "left")
               .withColumn("_ok", F.coalesce(F.col("_present"), F.lit(False))
                           & (F.col("seq") == F.col("_first"))
                           & F.coalesce(F.col("seq") < first_wild, F.lit(True))))
    rejects = checked.where(~F.col("_ok")).select("seq", "key", F.lit("missing_row").alias("reason"))
    kept = table.join(named.select(F.col("key").alias(key)).distinct(), key, "left_anti")
    kept = kept.where(~wild.exists())
    return Applied(kept.select(*table.columns), rejects)


def delete_nodes(nodes: DataFrame, keys: DataFrame) -> Applied:
    """Delete nodes by ``node_ip`` (``keys``: seq, key), in order; see delete_keys."""
    return delete_keys(nodes, keys, "node_ip")


def delete_applications(apps: DataFrame, keys: DataFrame) -> Applied:
    """Delete application names (``keys``: seq, key), in order; see delete_keys."""
    return delete_keys(apps, keys, "name")


def key_list(spark, keys: list[str]) -> DataFrame:
    """Request keys given in order, as a ``(seq, key)`` table."""
    return spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "seq long, key string")


def node_outages(points: DataFrame, now: dt.datetime, silence: str = PLACEMENT_LOOKBACK) -> DataFrame:
    """Every stretch of more than ``silence`` that a node went without a heartbeat, up to ``now``.

    ``back`` is the heartbeat that ended it, NULL while it goes on; ``seconds`` is its length so
    far.  Neighbours are found within each node and day, then between the last and first heartbeats
    of a node's days, so that no task sorts the whole history of a node.
    """
    beats = (points.where((F.col("measurement") == F.lit("node")) & (F.col("node_ip") != F.lit(""))
                          & (F.col("time") <= F.lit(to_utc_literal(now))))
             .select("node_ip", utc_date("time").alias("_day"), "time").distinct())
    in_day = beats.select("node_ip", F.col("time").alias("last_seen"), F.lead("time").over(
        Window.partitionBy("node_ip", "_day").orderBy("time")).alias("back")).where(F.col("back").isNotNull())
    days = beats.groupBy("node_ip", "_day").agg(F.min("time").alias("_first"), F.max("time").alias("last_seen"))
    between = days.select("node_ip", "last_seen", F.lead("_first").over(
        Window.partitionBy("node_ip").orderBy("_day")).alias("back"))
    until = F.coalesce("back", F.lit(to_utc_literal(now)))
    micros = F.unix_micros(until) - F.unix_micros("last_seen")
    return (in_day.unionByName(between).withColumn("seconds", micros / F.lit(1e6))
            .where(F.col("seconds") > F.lit(parse_duration(silence).total_seconds())))


# ---------------------------------------------------------------- placements


def application_points(points: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Application points with non-empty instance and node_ip, up to ``now`` if given."""
    app = points.where(F.col("measurement") == F.lit("application"))
    if now is not None:
        app = app.where(F.col("time") <= F.lit(to_utc_literal(now)))
    return app.where((F.col("instance") != F.lit("")) & (F.col("node_ip") != F.lit("")))


def placements(points: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Distinct (node_ip, instance) pairs of application points."""
    return application_points(points, now).select("node_ip", "instance").distinct()


def active_placements(points: DataFrame, now: dt.datetime,
                      lookback: str = PLACEMENT_LOOKBACK) -> DataFrame:
    """Pairs seen in ``now - lookback < time <= now``, every application of a node."""
    app = points.where(F.col("measurement") == F.lit("application"))
    recent = filter_lookback(app, lookback, now)
    return placements(recent)


def sync_applications(apps: DataFrame, found: DataFrame) -> Applied:
    """Add instance names (``found.instance``) to the applications table.

    Empty names are rejected; the table is a set of names, so a rerun changes nothing.
    """
    names = found.select(F.col("instance").alias("name"))
    rejects = names.where(F.col("name").isNull() | (F.col("name") == F.lit(""))).select(
        "name", F.lit("empty_name").alias("reason")).distinct()
    good = names.where(F.col("name") != F.lit(""))
    return Applied(apps.select("name").unionByName(good).distinct(), rejects)


def get_applications(apps: DataFrame, name: str) -> DataFrame:
    """One application name, or ``all``."""
    if not name:
        return apps.where(F.lit(False))
    return filter_keys(apps, name=name)


def search_applications(apps: DataFrame, text: str) -> DataFrame:
    """Names containing a match of ``text`` as a case-sensitive regular expression.

    The text is not escaped, so ``.`` matches any character; empty text matches all.
    """
    if not is_regex(apps.sparkSession, text):
        raise ValueError(f"not a regular expression: {text!r}")
    return apps.where(F.col("name").rlike(text))


def sync_mapping(mapping: DataFrame, found: DataFrame) -> Applied:
    """Upsert (instance, node_ip) pairs into the mapping by ``instance@node_ip``.

    When two pairs give one key, the one with the greatest node_ip is kept.  Pairs
    only accumulate, and a rerun changes nothing.
    """
    pairs = found.select("instance", "node_ip")
    rejects = pairs.where((F.col("instance") == F.lit("")) | (F.col("node_ip") == F.lit(""))).select(
        "instance", "node_ip", F.lit("empty_name").alias("reason")).distinct()
    good = pairs.where((F.col("instance") != F.lit("")) & (F.col("node_ip") != F.lit("")))
    rows = mapping.select("instance", "node_ip").unionByName(good).withColumn(
        "key", placement_key(F.col("instance"), F.col("node_ip")))
    table = _newest(rows, "key", ["node_ip", "instance"], ["instance", "node_ip"])
    return Applied(table.select("key", "instance", "node_ip"), rejects)


def mapping_by_node(mapping: DataFrame, ip: str) -> DataFrame:
    """Mapping rows of one node; ``all`` is a literal here, an empty ip finds nothing."""
    if not ip:
        return mapping.where(F.lit(False))
    return filter_keys(mapping, wildcard=False, node_ip=ip)


def mapping_by_instance(mapping: DataFrame, instance: str) -> DataFrame:
    """Mapping rows of one counter key; ``all`` is a literal, an empty key finds nothing."""
    if not instance:
        return mapping.where(F.lit(False))
    return filter_keys(mapping, wildcard=False, instance=instance)


# ---------------------------------------------------------------- listings


def list_measurements(points: DataFrame) -> DataFrame:
    """Distinct measurements other than ``application``."""
    return (points.where(F.col("measurement") != F.lit("application"))
            .select("measurement").distinct())


def list_node_instances(points: DataFrame, ip: str = WILDCARD) -> DataFrame:
    """Sorted distinct field names per host measurement, for one node or ``all``.

    One scan and one grouping: names of unselected nodes become NULL and are not
    collected, so a measurement the selection lacks gets an empty list.  Each set
    holds the distinct field names of one measurement (partially merged before the
    shuffle), a group bounded by the names, not the rows.
    """
    host = points.where(F.col("measurement") != F.lit("application"))
    selected = F.lit(True) if ip == WILDCARD else F.coalesce(F.col("node_ip") == F.lit(ip), F.lit(False))
    return host.groupBy("measurement").agg(
        F.sort_array(F.collect_set(F.when(selected, F.col("instance")))).alias("instances"))


def list_instances_by_node(points: DataFrame, ips: list[str]) -> DataFrame:
    """Sorted distinct field names per host measurement for each address of ``ips``, taken literally.

    Each address has a row for every measurement of the fleet, with an empty list where it
    reports none.  One scan and one grouping serve all addresses.
    """
    host = points.where(F.col("measurement") != F.lit("application"))
    lists = [F.struct(F.lit(ip).alias("ip"), F.sort_array(F.collect_set(
        F.when(F.col("node_ip") == F.lit(ip), F.col("instance")))).alias("instances")) for ip in ips]
    return (host.groupBy("measurement").agg(F.array(*lists).alias("_nodes"))
            .select("measurement", F.inline("_nodes")).select("ip", "measurement", "instances"))


def list_application_instances(points: DataFrame, ip: str) -> DataFrame:
    """Distinct non-empty counter keys one node (or ``all``) has reported, at any time."""
    app = points.where(F.col("measurement") == F.lit("application"))
    app = filter_keys(app, node_ip=ip)
    return app.where(F.col("instance") != F.lit("")).select("instance").distinct()
