"""Reports on the whole points history: what is unusual, what fills up, what changed, and what moves together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import analysis
from fleetlens.plans.common import REPORT_TIME, points, prepare


def readings_out_of_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far from what their series usually shows, without a limit set for each measure."""
    prepare(spark)
    return analysis.unusual_readings(points(spark, tables_dir))


def disks_filling_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast the free space of every mount shrinks, by its last 30 days, and when it will be gone."""
    prepare(spark)
    return analysis.disk_forecast(points(spark, tables_dir, "filesystem", "30d"), "30d", REPORT_TIME)


def systems_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which release, size and host name each node had at any time."""
    prepare(spark)
    return analysis.node_history(points(spark, tables_dir, "node"))


def measures_moving_with_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which host measures rise and fall with which application counters, by the hour."""
    prepare(spark)
    return analysis.counter_correlations(points(spark, tables_dir))


READINGS_OUT_OF_LINE_SQL = """
WITH r AS (
  SELECT DISTINCT measurement, node_ip, instance, tags['mount_point'] AS mount_point, tags['device_name'] AS device_name,
         tags['interface'] AS interface, time, value
  FROM points WHERE measurement <> 'node' AND value IS NOT NULL
), u AS (
  SELECT *, median(value) OVER (PARTITION BY measurement, node_ip, instance, mount_point, device_name, interface) AS usual FROM r
), s AS (
  SELECT *, median(abs(value - usual)) OVER (PARTITION BY measurement, node_ip, instance, mount_point, device_name, interface) AS spread FROM u
)
SELECT * FROM s WHERE abs(value - usual) > 6 * spread
"""

SYSTEMS_OVER_TIME_SQL = """
WITH h AS (
  SELECT node_ip, tags['host_name'] AS host_name, tags['platform'] AS platform, tags['os'] AS os, tags['os_version'] AS os_version,
         tags['os_release'] AS os_release, tags['max_cpus'] AS max_cpus, tags['ncpus'] AS ncpus, tags['bitwidth'] AS bitwidth, time
  FROM points WHERE measurement = 'node' AND node_ip <> '' AND tags IS NOT NULL
), one AS (
  SELECT *, row(host_name, platform, os, os_version, os_release, max_cpus, ncpus, bitwidth) AS facts FROM h
  QUALIFY row_number() OVER (PARTITION BY node_ip, time ORDER BY host_name DESC NULLS LAST, platform DESC NULLS LAST,
    os DESC NULLS LAST, os_version DESC NULLS LAST, os_release DESC NULLS LAST, max_cpus DESC NULLS LAST,
    ncpus DESC NULLS LAST, bitwidth DESC NULLS LAST) = 1
), changed AS (
  SELECT * FROM one QUALIFY lag(facts) OVER (PARTITION BY node_ip ORDER BY time) IS DISTINCT FROM facts
)
SELECT * EXCLUDE (time, facts), time AS valid_from, lead(time) OVER (PARTITION BY node_ip ORDER BY time) AS valid_to FROM changed
"""

MEASURES_MOVING_WITH_COUNTERS_SQL = """
WITH p AS (
  SELECT DISTINCT measurement, time, node_name, node_ip, instance, tags, value FROM points WHERE value IS NOT NULL AND node_ip <> ''
), h AS (
  SELECT measurement, instance, node_ip, time_bucket(INTERVAL 1 HOUR, time) AS hour,
         CASE WHEN measurement IN ('cpu', 'memory', 'interfaces') THEN avg(value)
              WHEN measurement IN ('filesystem', 'process') THEN max(value) ELSE sum(value) END AS value
  FROM p WHERE measurement IN ('cpu', 'memory', 'filesystem', 'net', 'page', 'process', 'interfaces', 'application')
  GROUP BY measurement, instance, node_ip, hour
)
SELECT c.instance AS counter, m.measurement, m.instance, count(*) AS pairs,
       CASE WHEN min(round(m.value, 9)) < max(round(m.value, 9)) AND min(c.value) < max(c.value) THEN round(corr(m.value, c.value), 6) END AS correlation
FROM h m JOIN h c USING (node_ip, hour) WHERE m.measurement <> 'application' AND c.measurement = 'application'
GROUP BY c.instance, m.measurement, m.instance
"""
