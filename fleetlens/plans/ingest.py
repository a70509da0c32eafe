"""Ingest jobs: host samples, counter lines and envelopes into records and points.

Jobs that store something write below the session's shared folder (see
``fleetlens.session.run_dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.counters import counter_points, parse_counters, sum_counters
from fleetlens.operators.points import (
    by_time_range,
    distinct_points,
    host_point_rows,
    missing_points,
    records_to_points,
    unique_host_points,
)
from fleetlens.operators.shape import (
    HOST_INPUTS,
    SHIPPED_DEVICE_INCLUDE,
    filter_devices,
    filter_interfaces,
    shape,
    shape_rows,
    unique_records,
)
from fleetlens.plans.common import METRICS_TOPIC, prepare, table
from fleetlens.session import run_dir
from fleetlens.sinks.files import read_points, write_points, write_snapshot
from fleetlens.sources.envelopes import read_envelopes

# Include lists of the shipped configuration: devices by pattern, no interface list.
DEVICE_INCLUDE = SHIPPED_DEVICE_INCLUDE
INTERFACE_INCLUDE = None


def selected_samples(spark: SparkSession, tables_dir: str, measurement: str) -> DataFrame:
    """Landed samples of one host input, with its include list applied."""
    samples = table(spark, tables_dir, HOST_INPUTS[measurement].table)
    if measurement == "filesystem":
        samples = filter_devices(samples, DEVICE_INCLUDE)
    if measurement == "interfaces":
        samples = filter_interfaces(samples, INTERFACE_INCLUDE)
    return samples


def host_records(spark: SparkSession, tables_dir: str, measurement: str) -> DataFrame:
    """Records of one host input, exactly repeated sample rows counted once."""
    prepare(spark)
    return shape(selected_samples(spark, tables_dir, measurement), measurement)


def node_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node records: attributes as tags, a heartbeat field."""
    return host_records(spark, tables_dir, "node")


def cpu_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cpu records: percentages and load averages as fields."""
    return host_records(spark, tables_dir, "cpu")


def memory_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memory records: byte counts as fields."""
    return host_records(spark, tables_dir, "memory")


def filesystem_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filesystem records, one per mount kept by the device include list."""
    return host_records(spark, tables_dir, "filesystem")


def net_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net records, one per card, the card as tag ``instance``."""
    return host_records(spark, tables_dir, "net")


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paging records."""
    return host_records(spark, tables_dir, "page")


def process_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process count records."""
    return host_records(spark, tables_dir, "process")


def interface_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card records (every card, up or down)."""
    return host_records(spark, tables_dir, "interfaces")


def all_host_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the eight host inputs merged, each exact repeat once, in one shuffle."""
    prepare(spark)
    rows = None
    for measurement in HOST_INPUTS:
        part = shape_rows(selected_samples(spark, tables_dir, measurement), measurement)
        rows = part if rows is None else rows.unionByName(part)
    return unique_records(rows)


def merged_host_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the eight host inputs (see host_point_rows), repeats included."""
    merged = None
    for measurement in HOST_INPUTS:
        rows = host_point_rows(selected_samples(spark, tables_dir, measurement), measurement)
        merged = rows if merged is None else merged.unionByName(rows)
    return merged


def all_host_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of the eight host inputs merged, then de-duplicated in one shuffle."""
    return unique_host_points(merged_host_rows(spark, tables_dir))


def host_samples_to_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eight sample tables shaped, filtered, merged and unpivoted into stored points.

    The points are appended to a points table partitioned by measurement and UTC
    date; the job returns that table read back.
    """
    prepare(spark)
    out = run_dir(spark, "host_points")
    write_points(all_host_points(spark, tables_dir), f"{out}/points")
    return read_points(spark, f"{out}/points")


def counter_tick_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid counter lines summed per node, key and 10-second tick.

    The sums are stored once, appended to the points table as application points,
    and returned read back.
    """
    prepare(spark)
    out = run_dir(spark, "counter_sums")
    lines = table(spark, tables_dir, "counter_lines")
    sums = write_snapshot(sum_counters(parse_counters(lines)), f"{out}/sums")
    write_points(by_time_range(counter_points(sums)), f"{out}/points")
    return sums


def parsed_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes of the metrics topic parsed once and stored with their quarantine reasons."""
    prepare(spark)
    out = run_dir(spark, "envelopes")
    read = read_envelopes(table(spark, tables_dir, "envelopes"), METRICS_TOPIC)
    return write_snapshot(read.rows, f"{out}/parsed")


def envelope_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per data element of each message, unreadable parts quarantined."""
    rows = parsed_envelopes(spark, tables_dir)
    return rows.where(F.col("reason").isNull()).drop("reason")


def envelope_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and elements set aside, with the reason."""
    rows = parsed_envelopes(spark, tables_dir)
    return rows.where(F.col("reason").isNotNull()).select("msg_id", "item", "reason")


def envelopes_to_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published envelopes stored as points, one per numeric field, no row twice.

    Each msg_id counts once (its first copy), then exactly repeated points from
    different messages are dropped.  The parsed points are cached (memory and disk)
    while they are written: the range partitioning of the write samples its input,
    and the cache spares a second JSON parse for that pass.
    """
    prepare(spark)
    out = run_dir(spark, "envelope_points")
    read = read_envelopes(table(spark, tables_dir, "envelopes"), METRICS_TOPIC)
    parsed = records_to_points(read.records).persist()
    try:
        write_points(distinct_points(parsed), f"{out}/points")
    finally:
        parsed.unpersist()
    return read_points(spark, f"{out}/points")


def refill_points(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Append to the points table ``store`` what the message topic has and the table lost; returns these points.

    A second run appends nothing.  They are written to a folder of their own first, so that the table is not
    read while it changes.
    """
    lost = missing_points(envelopes_to_points(spark, tables_dir), read_points(spark, store))
    lost = write_snapshot(lost, run_dir(spark, "lost_points"))
    write_points(by_time_range(lost, "measurement"), store)
    return lost


# DuckDB statement of the counter tick sums over the landed lines, kept as a test oracle.
COUNTER_TICK_SUMS_SQL = """
WITH v AS (
  SELECT time, node_name, node_ip, split_part(line, '|', 1) AS counter,
         TRY_CAST(split_part(line, '|', 2) AS BIGINT) AS increment
  FROM counter_lines
  WHERE length(line) - length(replace(line, '|', '')) = 1
    AND strlen(line) <= 4096
    AND regexp_full_match(split_part(line, '|', 2), '[+-]?[0-9]+')
)
SELECT node_ip, to_timestamp((epoch_us(time) - epoch_us(time) % 10000000) // 1000000) AS time, counter,
       max(node_name) AS node_name, sum(CAST(increment AS DECIMAL(38,0))) AS value
FROM v WHERE increment IS NOT NULL
GROUP BY ALL
"""
