"""Rollup reports over the points table, as the monitoring routes serve them.

Host rollups run for the whole fleet at once (one series per node and field); the
lookback picks the bucket width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.rollups import application_rollup, downsample, node_rollup
from fleetlens.plans.common import REPORT_TIME, points, prepare
from fleetlens.session import run_dir
from fleetlens.sinks.files import write_snapshot


def _fleet(spark: SparkSession, tables_dir: str, measurement: str, lookback: str) -> DataFrame:
    prepare(spark)
    return node_rollup(points(spark, tables_dir, measurement, lookback), measurement, lookback, REPORT_TIME)


def cpu_last_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MEAN cpu per node, field and 1-minute bucket over the last day."""
    return _fleet(spark, tables_dir, "cpu", "1d")


def memory_last_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MEAN memory per node, field and 5-minute bucket over the last week."""
    return _fleet(spark, tables_dir, "memory", "7d")


def filesystem_last_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAX filesystem per node, field and mount, 10-minute buckets over the last 30 days."""
    return _fleet(spark, tables_dir, "filesystem", "30d")


def net_last_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SUM net per node and field over all cards, 30-minute buckets over the last 90 days."""
    return _fleet(spark, tables_dir, "net", "90d")


def page_last_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SUM paging per node and field, 5-minute buckets over the last week."""
    return _fleet(spark, tables_dir, "page", "7d")


def process_last_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAX process counts per node and field, 10-minute buckets over the last 30 days."""
    return _fleet(spark, tables_dir, "process", "30d")


def interfaces_last_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MEAN card speed per node, field and card, 1-minute buckets over the last hour."""
    return _fleet(spark, tables_dir, "interfaces", "1h")


def application_fleet_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter totals across the fleet per key, 5-minute buckets over the last week."""
    prepare(spark)
    return application_rollup(points(spark, tables_dir, "application", "7d"), "all", "all", "7d",
                              REPORT_TIME)


def orders_created_on_hub_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One counter on one node, 10-minute buckets over the last 30 days."""
    prepare(spark)
    return application_rollup(points(spark, tables_dir, "application", "30d"), "10.200.0.10",
                              "orders.created", "30d", REPORT_TIME)


def _rollup_sql(measurement: str, aggregate: str, tags: tuple[str, ...], start: str, end_bucket: str,
                first_bucket: str, width_seconds: int, filters: str = "",
                series: tuple[str, ...] = ("node_ip", "instance")) -> str:
    """DuckDB SQL of a gap-filled rollup over the ``points`` view (used as a test oracle)."""
    tag_cols = "".join(f", tags['{t}'] AS {t}" for t in tags)
    keys = ", ".join([*series, *tags])
    join = " AND ".join(f"g.{k} IS NOT DISTINCT FROM a.{k}" for k in [*series, *tags])
    width_us = width_seconds * 1_000_000
    return f"""
WITH p AS (
  SELECT DISTINCT time, node_name, node_ip, instance, tags, value FROM points
  WHERE measurement = '{measurement}' AND value IS NOT NULL
    AND time > TIMESTAMPTZ '{start}' AND time <= TIMESTAMPTZ '2024-01-31 00:00:00+00' {filters}
), a AS (
  SELECT {keys}, to_timestamp((epoch_us(time) - epoch_us(time) % {width_us}) // 1000000) AS bucket,
         {aggregate}(value) AS value
  FROM (SELECT *{tag_cols} FROM p) GROUP BY ALL
), g AS (
  SELECT {keys}, unnest(generate_series(TIMESTAMPTZ '{first_bucket}', TIMESTAMPTZ '{end_bucket}',
                                        INTERVAL {width_seconds} SECOND)) AS bucket
  FROM (SELECT DISTINCT {keys} FROM a)
)
SELECT {", ".join("g." + k for k in [*series, *tags])}, g.bucket, a.value
FROM g LEFT JOIN a ON {join} AND g.bucket = a.bucket
ORDER BY {", ".join(f"{k} NULLS FIRST" for k in [*series, *tags])}, bucket DESC
"""


# DuckDB statements of the same reports over the landed tables, kept as test oracles.
CPU_LAST_DAY_SQL = _rollup_sql("cpu", "avg", (), "2024-01-30 00:00:00+00", "2024-01-31 00:00:00+00",
                               "2024-01-30 00:00:00+00", 60)
MEMORY_LAST_WEEK_SQL = _rollup_sql("memory", "avg", (), "2024-01-24 00:00:00+00", "2024-01-31 00:00:00+00",
                                   "2024-01-24 00:00:00+00", 300)
FILESYSTEM_LAST_MONTH_SQL = _rollup_sql("filesystem", "max", ("mount_point", "device_name"),
                                        "2024-01-01 00:00:00+00", "2024-01-31 00:00:00+00",
                                        "2024-01-01 00:00:00+00", 600)
NET_LAST_QUARTER_SQL = _rollup_sql("net", "sum", (), "2023-11-02 00:00:00+00", "2024-01-31 00:00:00+00",
                                   "2023-11-02 00:00:00+00", 1800)
PAGE_LAST_WEEK_SQL = _rollup_sql("page", "sum", (), "2024-01-24 00:00:00+00", "2024-01-31 00:00:00+00",
                                 "2024-01-24 00:00:00+00", 300)
PROCESS_LAST_MONTH_SQL = _rollup_sql("process", "max", (), "2024-01-01 00:00:00+00", "2024-01-31 00:00:00+00",
                                     "2024-01-01 00:00:00+00", 600)
INTERFACES_LAST_HOUR_SQL = _rollup_sql("interfaces", "avg", ("interface",), "2024-01-30 23:00:00+00",
                                       "2024-01-31 00:00:00+00", "2024-01-30 23:00:00+00", 60)
APPLICATION_FLEET_WEEK_SQL = _rollup_sql("application", "sum", (), "2024-01-24 00:00:00+00",
                                         "2024-01-31 00:00:00+00", "2024-01-24 00:00:00+00", 300,
                                         series=("instance",))
ORDERS_CREATED_ON_HUB_MONTH_SQL = _rollup_sql(
    "application", "sum", (), "2024-01-01 00:00:00+00", "2024-01-31 00:00:00+00",
    "2024-01-01 00:00:00+00", 600,
    filters="AND node_ip = '10.200.0.10' AND instance = 'orders.created'", series=("instance",))


def cpu_on_hub_last_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MEAN cpu of the hub node 10.200.0.10 per field, 1-minute buckets over the last day.

    The single-node form of the cpu route: the address is a literal, and the series
    are the node's fields alone.
    """
    prepare(spark)
    return node_rollup(points(spark, tables_dir, "cpu", "1d"), "cpu", "1d", REPORT_TIME, ip="10.200.0.10")


CPU_ON_HUB_LAST_DAY_SQL = _rollup_sql("cpu", "avg", (), "2024-01-30 00:00:00+00", "2024-01-31 00:00:00+00",
                                      "2024-01-30 00:00:00+00", 60, filters="AND node_ip = '10.200.0.10'",
                                      series=("instance",))


def memory_of_single_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MEAN memory of the addresses 10.200.0.10 and ``all``, 5-minute buckets over the last week.

    Addresses are literals here, so ``all`` finds nothing unless a node has that very address.
    """
    prepare(spark)
    chosen = points(spark, tables_dir, "memory", "7d").where(F.col("node_ip").isin("10.200.0.10", "all"))
    return node_rollup(chosen, "memory", "7d", REPORT_TIME).withColumnRenamed("node_ip", "ip")


MEMORY_OF_SINGLE_NODES_SQL = f"""
SELECT node_ip AS ip, instance, bucket, value FROM ({MEMORY_LAST_WEEK_SQL})
WHERE node_ip IN ('10.200.0.10', 'all') ORDER BY ip, instance, bucket DESC
"""


def points_for_keeping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole points history as 30-minute aggregates, stored as a table of its own."""
    prepare(spark)
    return write_snapshot(downsample(points(spark, tables_dir)), run_dir(spark, "downsampled"))


POINTS_FOR_KEEPING_SQL = """
SELECT measurement, node_ip, instance, tags['mount_point'] AS mount_point, tags['device_name'] AS device_name,
       tags['interface'] AS interface, time_bucket(INTERVAL 30 MINUTE, time) AS bucket, count(*) AS samples,
       sum(value) AS total, min(value) AS lowest, max(value) AS highest
FROM (SELECT DISTINCT measurement, time, node_name, node_ip, instance, tags, value FROM points WHERE value IS NOT NULL)
GROUP BY ALL
"""
