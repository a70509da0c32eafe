"""Parameters shared by the packaged jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.time import parse_duration
from fleetlens.session import use_utc
from fleetlens.sources.tables import read_table, scan_points, table_path

# The moment the packaged reports are taken at: the end of the landed month.
REPORT_TIME = dt.datetime(2024, 1, 31, 0, 0, 0, tzinfo=dt.timezone.utc)
# The message topic agents publish on.
METRICS_TOPIC = "fleet_metrics"


def prepare(spark: SparkSession) -> None:
    """Session settings every job needs."""
    use_utc(spark)


def points(spark: SparkSession, tables_dir: str, measurement: str | None = None,
           lookback: str | None = None) -> DataFrame:
    """Points of one measurement (or all); with ``lookback`` only those of that time before the report."""
    path = table_path(tables_dir, "points")
    if lookback is None:
        return scan_points(spark, path, measurement)
    return scan_points(spark, path, measurement, REPORT_TIME - parse_duration(lookback), REPORT_TIME)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)
