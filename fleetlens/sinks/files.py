"""File sinks.

Stores the agent writes to (a time-series database, a document store, a message
topic) are re-aimed at folders: points as Parquet partitioned by measurement and
UTC date, documents as JSON in one folder per measurement, messages as
``(topic, value)`` JSON rows (the frame a Kafka sink also takes).
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.functions.time import utc_date


# Times in stored documents keep their microseconds.
DOCUMENT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a complete table to a new folder and return it read back.

    Each snapshot goes to a folder of its own, so readers never see a half-written
    table and the lineage of the returned DataFrame starts at the files.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_points(points: DataFrame, path: str, mode: str = "append") -> None:
    """Append points, partitioned by measurement and UTC date."""
    (points.select(*schemas.POINT_COLUMNS)
     .withColumn("date", utc_date("time"))
     .write.mode(mode).partitionBy("measurement", "date").parquet(path))


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """The points table as written by ``write_points``, without the date column."""
    return read_dated_points(spark, path).select(*schemas.POINT_COLUMNS)


def read_dated_points(spark: SparkSession, path: str, measurement: str | None = None) -> DataFrame:
    """Stored points with their date, of a whole store or of the folder of one ``measurement``.

    The schema is given, so that a folder without a file yet reads as empty and measurement names stay
    as written; the empty name is stored as a missing one.
    """
    fields = [f for f in schemas.POINTS.fields if measurement is None or f.name != "measurement"]
    stored = spark.read.schema(T.StructType([*fields, T.StructField("date", T.DateType())])).parquet(path)
    return stored.withColumn("measurement", F.coalesce("measurement", F.lit("")) if measurement is None else F.lit(measurement))


def documents(records: DataFrame) -> DataFrame:
    """A document ``{node, ip, info}`` per record; info holds time, tag and field."""
    return records.select(
        "measurement",
        F.col("tag")["node_name"].alias("node"),
        F.col("tag")["node_ip"].alias("ip"),
        F.struct(F.col("time").cast("timestamp").alias("time"),
                 F.col("tag").cast(schemas.TAGS).alias("tag"),
                 F.col("field").cast(schemas.FIELDS).alias("field")).alias("info"),
    )


def write_documents(records: DataFrame, path: str, mode: str = "append") -> None:
    """Insert documents, one folder (collection) per measurement; nothing is updated."""
    documents(records).write.mode(mode).partitionBy("measurement").json(path, timestampFormat=DOCUMENT_TIME)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents as written by ``write_documents``; the empty measurement name is stored as a missing one."""
    info = T.StructType([T.StructField("time", T.TimestampType()), T.StructField("tag", schemas.TAGS),
                         T.StructField("field", schemas.FIELDS)])
    schema = T.StructType([T.StructField("measurement", T.StringType()), T.StructField("node", T.StringType()),
                           T.StructField("ip", T.StringType()), T.StructField("info", info)])
    stored = spark.read.schema(schema).json(path, timestampFormat=DOCUMENT_TIME)
    return stored.select(F.coalesce("measurement", F.lit("")).alias("measurement"), "node", "ip", "info")


def publish_messages(messages: DataFrame, path: str) -> None:
    """Append ``(topic, value)`` messages as JSON rows, one folder per topic."""
    messages.select("topic", "value").write.mode("append").partitionBy("topic").json(path)


def console_lines(envelopes: DataFrame, limit: int) -> list[str]:
    """At most ``limit`` envelope texts, for printing; the rest are not fetched."""
    return [r["value"] for r in envelopes.select("value").limit(limit).collect()]


def print_console(envelopes: DataFrame, target: str = "stdout", limit: int = 20) -> int:
    """Print at most ``limit`` indented envelopes to ``stdout`` or ``stderr``."""
    if target not in ("stdout", "stderr"):
        raise ValueError(f"console target must be stdout or stderr, not {target!r}")
    stream = sys.stdout if target == "stdout" else sys.stderr
    lines = console_lines(envelopes, limit)
    for line in lines:
        stream.write(line + "\r\n")
    stream.flush()
    return len(lines)


def custom_output(records: DataFrame, fn, config: dict | None = None, checkpoint: str | None = None,
                  available_now: bool = True):
    """Hand routed records to a user function ``fn(records, batch_id, config)``.

    A batch DataFrame is handed over once as batch 0; a stream is handed over per
    micro-batch through ``foreachBatch`` with its own checkpoint, and the started
    query is returned.  The function should be idempotent per batch id, since a
    micro-batch may run again after a failure.
    """
    config = config or {}
    if not records.isStreaming:
        fn(records, 0, config)
        return None
    if not checkpoint:
        raise ValueError("a streaming output needs a checkpoint folder")
    writer = (records.writeStream.foreachBatch(lambda df, batch_id: fn(df, batch_id, config))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
