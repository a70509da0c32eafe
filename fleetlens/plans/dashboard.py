"""The whole system in one run: from landed samples and counter lines to the rollups a dashboard shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.time import parse_duration
from fleetlens.operators import inventory as inv
from fleetlens.operators.counters import counter_points, parse_counters, sum_counters
from fleetlens.operators.points import unique_host_points
from fleetlens.operators.rollups import dashboard_rollup
from fleetlens.operators.shape import HOST_INPUTS
from fleetlens.plans.common import REPORT_TIME, prepare, table
from fleetlens.plans.ingest import DEVICE_INCLUDE, merged_host_rows
from fleetlens.session import run_dir
from fleetlens.sinks.files import read_dated_points, write_points, write_snapshot

LOOKBACK = "1h"


def store_samples(spark: SparkSession, tables_dir: str, store: str) -> None:
    """Append the points of all nine inputs to ``store`` in one write, each repeat once."""
    # Kept while they are written: counting and ranging the points would sum them again.
    sums = sum_counters(parse_counters(table(spark, tables_dir, "counter_lines"))).persist()
    counters = counter_points(sums).withColumn("_tags", F.array().cast("array<struct<key:string,value:string>>")).drop("tags")
    try:
        write_points(unique_host_points(merged_host_rows(spark, tables_dir).unionByName(counters)), store)
    finally:
        sums.unpersist()


def update_inventories(spark: SparkSession, points: DataFrame, folder: str) -> None:
    """Write the nodes, applications and mapping tables that the stored points give."""
    nodes = inv.sync_nodes(inv.empty(spark, schemas.NODES), points)
    write_snapshot(nodes.table, f"{folder}/nodes")
    # Both tables come from the same pairs, which are far fewer than the points.
    found = write_snapshot(inv.placements(points, REPORT_TIME), f"{folder}/placements")
    write_snapshot(inv.sync_applications(inv.empty(spark, schemas.APPLICATIONS), found).table, f"{folder}/applications")
    write_snapshot(inv.sync_mapping(inv.empty(spark, schemas.MAPPING), found).table, f"{folder}/mapping")


def samples_to_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all landed samples as points, update the inventories, and roll up the last hour of every node.

    Each step opens only its part of the store: the heartbeats, the application points, and the dates
    of the last hour.
    """
    prepare(spark)
    folder = run_dir(spark, "dashboard")
    store_samples(spark, tables_dir, f"{folder}/points")
    points = read_dated_points(spark, f"{folder}/points")
    update_inventories(spark, points, folder)
    since = (REPORT_TIME - parse_duration(LOOKBACK)).date()
    recent = points.where(F.col("date").between(F.lit(since), F.lit(REPORT_TIME.date())))
    return dashboard_rollup(recent, LOOKBACK, REPORT_TIME)


def _sample_points_sql(measurement: str) -> str:
    """The points of one host input in the last hour, over its sample table."""
    spec = HOST_INPUTS[measurement]
    keep = " OR ".join(f"regexp_matches(device_name, '{p}')" for p in DEVICE_INCLUDE.split(";"))
    tags = {t: (f'"{t}"' if t in spec.tags else "NULL") for t in ("mount_point", "device_name")}
    # The name of a net card only keeps two cards' equal readings apart.
    card = "interface" if measurement == "interfaces" else "instance" if measurement == "net" else "NULL"
    others = ", ".join(f'"{t}"' for t in spec.tags) or "NULL"
    readings = "UNION ALL ".join(f"""SELECT '{measurement}' AS measurement, time, node_name, node_ip, '{f}' AS field,
  {tags["mount_point"]} AS mount_point, {tags["device_name"]} AS device_name, {card} AS card, [{others}] AS tags, "{f}" AS value
  FROM {spec.table} WHERE {keep if measurement == "filesystem" else "true"}
""" for f in spec.fields)
    return readings


# The dashboard's result over the landed tables, in DuckDB's SQL.
DASHBOARD_SQL = f"""
WITH samples AS (
  SELECT DISTINCT * FROM ({"UNION ALL ".join(_sample_points_sql(m) for m in HOST_INPUTS if m != "node")})
  WHERE value IS NOT NULL
), ticks AS (
  SELECT node_ip, to_timestamp(epoch_us(time) // 10000000 * 10) AS time, split_part(line, '|', 1) AS counter,
         sum(TRY_CAST(split_part(line, '|', 2) AS BIGINT)) AS value
  FROM counter_lines
  WHERE length(line) - length(replace(line, '|', '')) = 1 AND strlen(line) <= 4096
    AND regexp_full_match(split_part(line, '|', 2), '[+-]?[0-9]+') AND TRY_CAST(split_part(line, '|', 2) AS BIGINT) IS NOT NULL
  GROUP BY ALL
), counted AS (
  SELECT measurement, time, node_ip, field AS instance, mount_point, device_name,
         CASE WHEN measurement = 'interfaces' THEN card END AS interface, value FROM samples
  UNION ALL SELECT 'application', time, node_ip, counter, NULL, NULL, NULL, value FROM ticks
), rolled AS (
  SELECT measurement, node_ip, instance, mount_point, device_name, interface, time_bucket(INTERVAL 1 MINUTE, time) AS bucket,
         CASE WHEN measurement IN ('cpu', 'memory', 'interfaces') THEN avg(value)
              WHEN measurement IN ('filesystem', 'process') THEN max(value) ELSE sum(value) END AS value
  FROM counted
  WHERE time > TIMESTAMPTZ '2024-01-30 23:00:00+00' AND time <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
  GROUP BY 1, 2, 3, 4, 5, 6, 7
), grid AS (
  SELECT DISTINCT measurement, node_ip, instance, mount_point, device_name, interface, minute
  FROM rolled, generate_series(TIMESTAMPTZ '2024-01-30 23:00:00+00', TIMESTAMPTZ '2024-01-31 00:00:00+00', INTERVAL 1 MINUTE) AS m(minute)
)
SELECT g.measurement, g.node_ip, g.instance, g.mount_point, g.device_name, g.interface, g.minute AS bucket, r.value
FROM grid g LEFT JOIN rolled r ON r.bucket = g.minute AND r.measurement = g.measurement AND r.node_ip = g.node_ip
  AND r.instance = g.instance AND r.mount_point IS NOT DISTINCT FROM g.mount_point
  AND r.device_name IS NOT DISTINCT FROM g.device_name AND r.interface IS NOT DISTINCT FROM g.interface
"""
