"""Application counters: datagram lines ``key|integer`` summed per node, key and tick."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import bucket_start

# Longest datagram a client sends, in UTF-8 bytes.
MAX_LINE_BYTES = 4096
# Collection interval of the counter input.
DEFAULT_TICK = dt.timedelta(seconds=10)
# A counter value: optional sign then ASCII digits, nothing else (not even a final newline).
_INTEGER = r"\A[+-]?[0-9]+\z"
COUNTER_SUM_TYPE = "decimal(38,0)"


def counter_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with ``counter`` and ``increment``, both NULL when the line is invalid.

    A line is valid when it holds exactly one ``|``, is at most 4,096 bytes, and its
    value is a signed 64-bit integer written as an optional sign and ASCII digits.
    The key before ``|`` is kept exactly and may be empty.
    """
    parts = F.split(F.col(line_col), r"\|", -1)
    value_text = parts.getItem(1)
    increment = F.when(
        (F.size(parts) == 2)
        & (F.octet_length(F.col(line_col)) <= MAX_LINE_BYTES)
        & value_text.rlike(_INTEGER),
        value_text.try_cast("bigint"))
    others = [c for c in lines.columns if c != line_col]
    return lines.select(*others, F.when(increment.isNotNull(), parts.getItem(0)).alias("counter"),
                        increment.alias("increment"))


def parse_counters(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid lines as ``counter`` and ``increment``; other lines are dropped."""
    return counter_fields(lines, line_col).where(F.col("increment").isNotNull())


def sum_counters(parsed: DataFrame, tick: dt.timedelta = DEFAULT_TICK) -> DataFrame:
    """Exact sum of increments per node, epoch-aligned tick and counter.

    A tick with no valid line for a key emits nothing; a sum of 0 is kept.  The
    tick is stamped with its start.  ``node_name`` is the greatest non-NULL name of
    the group's lines.  Sums are ``decimal(38,0)`` so they cannot overflow.
    """
    return (parsed
            .withColumn("time", bucket_start("time", tick))
            .groupBy("node_ip", "time", "counter")
            .agg(F.max("node_name").alias("node_name"),
                 F.sum(F.col("increment").cast(COUNTER_SUM_TYPE)).cast(COUNTER_SUM_TYPE)
                 .alias("value"))
            .select("node_ip", "time", "counter", "node_name", "value"))


def counter_points(sums: DataFrame) -> DataFrame:
    """Tick sums as ``application`` points, the counter key as ``instance``."""
    return sums.select(
        F.lit("application").alias("measurement"),
        "time", "node_name", "node_ip",
        F.col("counter").alias("instance"),
        F.create_map().cast("map<string,string>").alias("tags"),
        F.col("value").cast("double").alias("value"),
    )


def counter_records(sums: DataFrame) -> DataFrame:
    """Tick sums as ``application`` records: one per node and tick, a field per key.

    The per-record map gathers one node's counters of one tick, a group bounded by
    the number of distinct keys a node reports in a tick.
    """
    grouped = (sums.groupBy("node_ip", "time")
               .agg(F.max("node_name").alias("node_name"),
                    F.map_from_entries(F.collect_list(F.struct(
                        F.col("counter"), F.col("value").cast("double")))).alias("field")))
    tag = F.map_filter(F.create_map(F.lit("node_name"), F.col("node_name"),
                                    F.lit("node_ip"), F.col("node_ip")),
                       lambda k, v: v.isNotNull())
    return grouped.select(F.lit("application").alias("measurement"), "time",
                          tag.alias("tag"), "field")
