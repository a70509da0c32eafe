"""Inventory jobs: nodes, applications and placements synced from the points table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens import schemas
from fleetlens.operators import inventory as inv
from fleetlens.plans.common import REPORT_TIME, points, prepare
from fleetlens.session import run_dir
from fleetlens.sinks.files import write_snapshot


def synced_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nodes table after a sync from an empty table: newest heartbeat per node.

    Writes the snapshot and the rejected empty addresses; returns the snapshot.
    """
    prepare(spark)
    out = run_dir(spark, "nodes")
    applied = inv.sync_nodes(inv.empty(spark, schemas.NODES), points(spark, tables_dir, "node"))
    write_snapshot(applied.rejects, f"{out}/rejects")
    return write_snapshot(applied.table, f"{out}/nodes")


def all_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every synced node with the reply time attached."""
    return inv.get_nodes(synced_nodes(spark, tables_dir), "all", REPORT_TIME)


def nodes_after_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete the hub node, then an unknown address (rejected); the nodes left."""
    nodes = synced_nodes(spark, tables_dir)
    out = run_dir(spark, "nodes_deleted")
    applied = inv.delete_nodes(nodes, inv.key_list(spark, ["10.200.0.10", "10.250.9.9"]))
    write_snapshot(applied.rejects, f"{out}/rejects")
    return write_snapshot(applied.table, f"{out}/nodes")


def synced_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counter key any node reported up to the report time."""
    prepare(spark)
    out = run_dir(spark, "applications")
    found = inv.placements(points(spark, tables_dir, "application"), REPORT_TIME)
    applied = inv.sync_applications(inv.empty(spark, schemas.APPLICATIONS), found)
    write_snapshot(applied.rejects, f"{out}/rejects")
    return write_snapshot(applied.table, f"{out}/applications")


def application_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The application named exactly ``Orders.Created``."""
    return inv.get_applications(synced_applications(spark, tables_dir), "Orders.Created")


def applications_after_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete ``orders.created``, then an unknown name (rejected); the names left."""
    apps = synced_applications(spark, tables_dir)
    out = run_dir(spark, "applications_deleted")
    applied = inv.delete_applications(apps, inv.key_list(spark, ["orders.created", "no.such.counter"]))
    write_snapshot(applied.rejects, f"{out}/rejects")
    return write_snapshot(applied.table, f"{out}/applications")


def applications_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application names matching the regular expression fragment ``rders.c``."""
    return inv.search_applications(synced_applications(spark, tables_dir), "rders.c")


def synced_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which counter keys ran on which nodes over the whole history, keyed instance@ip."""
    prepare(spark)
    out = run_dir(spark, "mapping")
    found = inv.placements(points(spark, tables_dir, "application"), REPORT_TIME)
    applied = inv.sync_mapping(inv.empty(spark, schemas.MAPPING), found)
    return write_snapshot(applied.table, f"{out}/mapping")


def hub_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapping rows of the hub node 10.200.0.10."""
    return inv.mapping_by_node(synced_mapping(spark, tables_dir), "10.200.0.10")


def api_request_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapping rows of the counter key ``api.request``."""
    return inv.mapping_by_instance(synced_mapping(spark, tables_dir), "api.request")


def recent_placements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(node_ip, instance) pairs seen in the minute before the report time."""
    prepare(spark)
    return inv.active_placements(points(spark, tables_dir, "application", inv.PLACEMENT_LOOKBACK), REPORT_TIME)


def host_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements present in the points table, application counters left out."""
    prepare(spark)
    return inv.list_measurements(points(spark, tables_dir))


def fleet_field_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names each host measurement reports across the fleet."""
    prepare(spark)
    return inv.list_node_instances(points(spark, tables_dir), "all")


def field_names_by_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names that three nodes report for each host measurement of the fleet."""
    prepare(spark)
    return inv.list_instances_by_node(points(spark, tables_dir), ["10.200.0.10", "10.0.0.39", "10.255.0.1"])


def silent_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each node was silent for more than a minute, up to the report time."""
    prepare(spark)
    return inv.node_outages(points(spark, tables_dir, "node"), REPORT_TIME)


def hub_counter_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter keys the hub node 10.200.0.10 ever reported."""
    prepare(spark)
    return inv.list_application_instances(points(spark, tables_dir, "application"), "10.200.0.10")


# DuckDB statements of the inventory jobs over the landed points, kept as test oracles.
_NEWEST_HEARTBEATS = """
SELECT node_name, node_ip, host_name, platform, os, os_version, os_release, max_cpus, ncpus, bitwidth, time
FROM (
  SELECT node_name, node_ip, tags['host_name'] AS host_name, tags['platform'] AS platform, tags['os'] AS os,
         tags['os_version'] AS os_version, tags['os_release'] AS os_release, tags['max_cpus'] AS max_cpus,
         tags['ncpus'] AS ncpus, tags['bitwidth'] AS bitwidth, time,
         row_number() OVER (PARTITION BY node_ip ORDER BY time DESC, node_name DESC NULLS LAST,
           tags['host_name'] DESC NULLS LAST, tags['platform'] DESC NULLS LAST, tags['os'] DESC NULLS LAST,
           tags['os_version'] DESC NULLS LAST, tags['os_release'] DESC NULLS LAST,
           tags['max_cpus'] DESC NULLS LAST, tags['ncpus'] DESC NULLS LAST,
           tags['bitwidth'] DESC NULLS LAST) AS rn
  FROM points WHERE measurement = 'node' AND node_ip <> ''
) WHERE rn = 1
"""
SYNCED_NODES_SQL = _NEWEST_HEARTBEATS
ALL_NODES_SQL = f"SELECT *, '2024-01-31T00:00:00.000000000Z' AS server_time FROM ({_NEWEST_HEARTBEATS})"
NODES_AFTER_DELETES_SQL = f"SELECT * FROM ({_NEWEST_HEARTBEATS}) WHERE node_ip <> '10.200.0.10'"
_APPLICATION_PAIRS = """
SELECT DISTINCT instance, node_ip FROM points
WHERE measurement = 'application' AND time <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
  AND instance <> '' AND node_ip <> ''
"""
SYNCED_APPLICATIONS_SQL = f"SELECT DISTINCT instance AS name FROM ({_APPLICATION_PAIRS})"
APPLICATION_NAMED_SQL = f"SELECT * FROM ({SYNCED_APPLICATIONS_SQL}) WHERE name = 'Orders.Created'"
APPLICATIONS_AFTER_DELETES_SQL = f"SELECT * FROM ({SYNCED_APPLICATIONS_SQL}) WHERE name <> 'orders.created'"
APPLICATIONS_MATCHING_SQL = f"SELECT * FROM ({SYNCED_APPLICATIONS_SQL}) WHERE regexp_matches(name, 'rders.c')"
SYNCED_MAPPING_SQL = f"""
SELECT key, instance, node_ip FROM (
  SELECT instance || '@' || node_ip AS key, instance, node_ip,
         row_number() OVER (PARTITION BY instance || '@' || node_ip ORDER BY node_ip DESC, instance DESC) AS rn
  FROM ({_APPLICATION_PAIRS})
) WHERE rn = 1
"""
HUB_APPLICATIONS_SQL = f"SELECT * FROM ({SYNCED_MAPPING_SQL}) WHERE node_ip = '10.200.0.10'"
API_REQUEST_NODES_SQL = f"SELECT * FROM ({SYNCED_MAPPING_SQL}) WHERE instance = 'api.request'"
RECENT_PLACEMENTS_SQL = """
SELECT DISTINCT node_ip, instance FROM points
WHERE measurement = 'application' AND time > TIMESTAMPTZ '2024-01-30 23:59:00+00'
  AND time <= TIMESTAMPTZ '2024-01-31 00:00:00+00' AND instance <> '' AND node_ip <> ''
"""
HOST_MEASUREMENTS_SQL = "SELECT DISTINCT measurement FROM points WHERE measurement <> 'application'"
FLEET_FIELD_NAMES_SQL = """
SELECT measurement, list_sort(list(DISTINCT instance)) AS instances
FROM points WHERE measurement <> 'application' GROUP BY measurement
"""
HUB_COUNTER_KEYS_SQL = """
SELECT DISTINCT instance FROM points
WHERE measurement = 'application' AND node_ip = '10.200.0.10' AND instance <> ''
"""
FIELD_NAMES_BY_NODE_SQL = """
SELECT ip, measurement, coalesce(list_sort(list(DISTINCT instance) FILTER (node_ip = ip AND instance IS NOT NULL)), []) AS instances
FROM points, (VALUES ('10.200.0.10'), ('10.0.0.39'), ('10.255.0.1')) AS asked(ip)
WHERE measurement <> 'application' GROUP BY ip, measurement
"""
SILENT_NODES_SQL = """
SELECT *, (epoch_us(coalesce(back, TIMESTAMPTZ '2024-01-31 00:00:00+00')) - epoch_us(last_seen)) / 1e6 AS seconds
FROM (
  SELECT node_ip, time AS last_seen, lead(time) OVER (PARTITION BY node_ip ORDER BY time) AS back
  FROM (SELECT DISTINCT node_ip, time FROM points
        WHERE measurement = 'node' AND node_ip <> '' AND time <= TIMESTAMPTZ '2024-01-31 00:00:00+00')
)
WHERE epoch_us(coalesce(back, TIMESTAMPTZ '2024-01-31 00:00:00+00')) - epoch_us(last_seen) > 60000000
"""
