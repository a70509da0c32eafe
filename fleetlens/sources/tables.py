"""Readers for the landed Parquet tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table, by name, from a folder of Parquet tables."""
    return spark.read.parquet(table_path(base_dir, name))


def scan_points(spark: SparkSession, path: str, measurement: str | None = None,
                since: dt.datetime | None = None, until: dt.datetime | None = None) -> DataFrame:
    """Points of one measurement (or all), optionally bounded in time.

    The measurement and time predicates reach the Parquet scan.  When the store is
    partitioned by ``measurement`` and ``date`` (as the points sink writes it), a date
    predicate beside the time one prunes whole folders.
    """
    df = spark.read.parquet(path)
    if measurement is not None:
        df = df.where(F.col("measurement") == F.lit(measurement))
    has_date = "date" in df.columns
    if since is not None:
        df = df.where(F.col("time") > F.lit(since))
        if has_date:
            df = df.where(F.col("date") >= F.lit(since.date()))
    if until is not None:
        df = df.where(F.col("time") <= F.lit(until))
        if has_date:
            df = df.where(F.col("date") <= F.lit(until.date()))
    if has_date:
        df = df.drop("date")
    return df.select(*schemas.POINT_COLUMNS)


def read_counter_lines(spark: SparkSession, path: str, streaming: bool = False,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Counter datagrams landed by agents, as a batch or a stream."""
    if not streaming:
        return spark.read.schema(schemas.COUNTER_LINES).parquet(path)
    reader = spark.readStream.schema(schemas.COUNTER_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
