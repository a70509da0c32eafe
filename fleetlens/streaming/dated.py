"""Rows that micro-batches add to tables kept by date, each batch in folders of its own.

A batch that runs again after a failure replaces its own folders and no others.  Readers open only the dates
they ask for, however long the table has been growing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.streaming.snapshots import exists


def write_dated(rows: DataFrame, root: str, batch_id: int) -> None:
    """Store the rows of one batch (with their ``date``) below ``root``."""
    (rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch").parquet(root))


def read_dated(spark: SparkSession, root: str, schema: T.StructType, dates: list[dt.date] | None = None,
               before: int | None = None) -> DataFrame:
    """Stored rows with ``date`` and ``batch``, of some dates or all, and of batches ``before`` one or all."""
    fields = [*schema.fields, T.StructField("date", T.DateType()), T.StructField("batch", T.LongType())]
    full = T.StructType(fields)
    folders = [root] if dates is None else [f"{root}/date={d}" for d in dates]
    folders = [folder for folder in folders if exists(spark, folder)]
    if not folders:
        # The filter tells Spark beforehand that there are no rows, so that joins with them cost nothing.
        return spark.createDataFrame([], full).where(F.lit(False))
    rows = spark.read.schema(full).option("basePath", root).parquet(*folders)
    return rows if before is None else rows.where(F.col("batch") < F.lit(before))


def dates_of(rows: DataFrame) -> list[dt.date]:
    """The distinct dates of ``rows``, one for each day of history at most."""
    return sorted(r["date"] for r in rows.select("date").distinct().collect())
