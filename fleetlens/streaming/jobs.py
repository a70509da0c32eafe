"""Streaming jobs: counters, envelopes, host samples, fan-out and inventory sync.

Every job reads landed files as a stream (one checkpoint per stream), runs until
the files present have been processed (``availableNow``) unless told to keep
running, and can be stopped and restarted from its checkpoint at any point.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens import schemas
from fleetlens.functions.time import utc_date
from fleetlens.operators import inventory as inv
from fleetlens.operators.counters import COUNTER_SUM_TYPE, DEFAULT_TICK, counter_fields, counter_points
from fleetlens.operators.envelopes import sample_envelopes, to_envelopes
from fleetlens.operators.points import host_points, records_to_points
from fleetlens.operators.routing import route_records
from fleetlens.operators.shape import (
    SHIPPED_DEVICE_INCLUDE,
    device_predicate,
    interface_predicate,
    sample_columns,
)
from fleetlens.sinks.files import print_console, write_documents
from fleetlens.sources.envelopes import DEFAULT_TOPIC, first_copies, parse_envelopes
from fleetlens.sources.tables import read_counter_lines
from fleetlens.streaming.dated import read_dated, write_dated
from fleetlens.streaming.snapshots import SnapshotTable, append_new_points, latest_snapshot

COUNTER_LATENESS = "1 minute"
REDELIVERY_WINDOW = dt.timedelta(minutes=10)
MESSAGE_LOG = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("arrived", T.TimestampType())])


def _finish(queries: list[StreamingQuery], wait: bool) -> list[StreamingQuery]:
    if wait:
        for q in queries:
            q.awaitTermination()
    return queries


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


# ---------------------------------------------------------------- counters


def counter_stream(lines: DataFrame, lateness: str = COUNTER_LATENESS,
                   tick: dt.timedelta = DEFAULT_TICK) -> DataFrame:
    """Tick sums of a counter-line stream, each tick emitted once after it closes.

    The watermark is taken on every landed line, valid or not, so the allowance
    counts from the newest line seen.  Invalid lines therefore travel to the
    aggregate (as one NULL-key group per node and tick) instead of being filtered
    first, which the optimizer would push below the watermark; groups without a
    valid line are dropped after aggregation.  Lines later than the allowance may
    be dropped.
    """
    seconds = int(tick.total_seconds())
    fields = counter_fields(lines.withWatermark("time", lateness))
    valid = F.col("increment").isNotNull()
    sums = (fields.groupBy(F.window("time", f"{seconds} seconds").alias("tick"), "node_ip", "counter")
            .agg(F.max(F.when(valid, F.col("node_name"))).alias("node_name"),
                 F.sum(F.col("increment").cast(COUNTER_SUM_TYPE)).cast(COUNTER_SUM_TYPE).alias("value"),
                 F.count("increment").alias("_valid")))
    return (sums.where(F.col("_valid") > 0)
            .select("node_ip", F.col("tick.start").alias("time"), "counter", "node_name", "value"))


def run_counter_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                       lateness: str = COUNTER_LATENESS, available_now: bool = True,
                       wait: bool = True, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Counter lines landed under ``source`` summed into ``out`` (Parquet, append-only)."""
    lines = read_counter_lines(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger)
    writer = (counter_stream(lines, lateness).writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    return _finish([_trigger(writer, available_now, None).start()], wait)


def run_counter_point_stream(spark: SparkSession, source: str, points_path: str, checkpoint: str,
                             lateness: str = COUNTER_LATENESS, available_now: bool = True,
                             wait: bool = True, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Counter lines landed under ``source`` appended to the points table, a point for each closed tick.

    Open ticks live in the checkpoint.  A batch that runs again after a stop skips the points it had stored.
    """
    lines = read_counter_lines(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_new_points(counter_points(batch), points_path, measurement="application")

    writer = (counter_stream(lines, lateness).writeStream.outputMode("append").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _finish([_trigger(writer, available_now, None).start()], wait)


# ---------------------------------------------------------------- envelopes


def envelope_messages(spark: SparkSession, source: str, topic: str = DEFAULT_TOPIC,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages of ``topic`` landed under ``source``, as a stream.

    Redeliveries are not dropped here: a watermark on arrival time would also drop
    first copies stored out of arrival order.  Each writer removes them instead,
    against what it has already stored.
    """
    reader = spark.readStream.schema(schemas.ENVELOPES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    msgs = reader.parquet(source).where(F.col("topic") == F.lit(topic))
    return msgs.select("msg_id", "arrived", "body")


def _parsed(messages: DataFrame) -> DataFrame:
    return parse_envelopes(messages, ["msg_id"])


def run_envelope_stream(spark: SparkSession, source: str, points_path: str, quarantine_path: str,
                        checkpoint: str, log_path: str | None = None, available_now: bool = True,
                        wait: bool = True, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Envelopes landed under ``source`` appended to the points table, no point twice.

    Each msg_id counts once: a batch skips messages its predecessors already took
    (the message log ``log_path`` is consulted within the redelivery window), and
    points already stored are skipped, so a replayed batch adds nothing.
    Quarantined messages of batch ``k`` go to ``quarantine_path/batch=k``.
    """
    messages = envelope_messages(spark, source, max_files_per_trigger=max_files_per_trigger)
    log_path = log_path or f"{points_path}_messages"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = _undelivered(spark, batch, log_path, batch_id).persist()
        rows = _parsed(fresh.select("msg_id", "body")).persist()
        try:
            rows.where(F.col("reason").isNotNull()).select("msg_id", "item", "reason") \
                .write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
            records = rows.where(F.col("reason").isNull()).drop("reason")
            append_new_points(records_to_points(records), points_path)
            write_dated(fresh.select("msg_id", "arrived", utc_date("arrived").alias("date")), log_path, batch_id)
        finally:
            rows.unpersist()
            fresh.unpersist()

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _finish([_trigger(writer, available_now, None).start()], wait)


# ---------------------------------------------------------------- host samples


def run_host_streams(spark: SparkSession, sources: dict[str, str], points_path: str,
                     checkpoint_root: str, device_include: str | None = SHIPPED_DEVICE_INCLUDE,
                     interface_include: str | None = None, available_now: bool = True,
                     wait: bool = True, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Each sample table landed under ``sources[measurement]`` appended to the points table.

    One stream and checkpoint per input.  Each batch becomes points (include lists
    applied first), and points already stored are skipped, so a repeated sample row
    in a later batch adds nothing.  Inputs write disjoint measurements.
    """
    queries = []
    for measurement, source in sources.items():
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.schema(_sample_schema(spark, source)).parquet(source)
        if measurement == "filesystem":
            stream = stream.where(device_predicate(F.col("device_name"), device_include, spark))
        if measurement == "interfaces":
            stream = stream.where(interface_predicate(F.col("interface"), interface_include))
        stream = stream.select(*sample_columns(measurement))

        def write_batch(batch: DataFrame, batch_id: int, m: str = measurement) -> None:
            append_new_points(host_points(batch, m), points_path, measurement=m)

        writer = (stream.writeStream.foreachBatch(write_batch)
                  .option("checkpointLocation", f"{checkpoint_root}/{measurement}"))
        queries.append(_trigger(writer, available_now, None).start())
    return _finish(queries, wait)


def _sample_schema(spark: SparkSession, source: str):
    # The landed files carry their schema; streams need it up front.
    return spark.read.parquet(source).schema


# ---------------------------------------------------------------- fan-out


def _undelivered(spark: SparkSession, batch: DataFrame, log_path: str, batch_id: int,
                 window: dt.timedelta = REDELIVERY_WINDOW) -> DataFrame:
    """Messages of a batch not yet delivered by earlier batches of this sink.

    A redelivery arrives within ``window`` of its first copy, in either storage
    order, so only log rows that arrived within ``window`` of the batch's arrival
    range are consulted.  The batch's own log folder is left out, so a replayed
    batch delivers its messages again and rewrites the same folders.
    """
    first = first_copies(batch)
    # Two scalars of the batch name the dates whose folders are opened.
    bounds = first.agg(F.min("arrived").alias("lo"), F.max("arrived").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return first
    low, high = bounds["lo"] - window, bounds["hi"] + window
    # A day more on each side covers a driver that shows times in another zone.
    dates = [low.date() + dt.timedelta(days=i) for i in range(-1, (high.date() - low.date()).days + 2)]
    log = (read_dated(spark, log_path, MESSAGE_LOG, dates).where(
        (F.col("batch") != F.lit(batch_id)) & F.col("arrived").between(F.lit(low), F.lit(high))).select("msg_id").distinct())
    return first.join(log, "msg_id", "left_anti")


def run_fanout_streams(spark: SparkSession, source: str, routes: DataFrame, out: str,
                       checkpoint_root: str, sinks: tuple[str, ...] = ("console", "messages",
                                                                         "documents", "points"),
                       console_limit: int = 5, available_now: bool = True, wait: bool = True,
                       max_files_per_trigger: int | None = None) -> dict[str, StreamingQuery | Exception]:
    """Deliver one record stream to every sink by the routes, one query per sink.

    Each sink has its own checkpoint, so one failing sink does not stop the others
    (its error is returned in place of its query).  Batch ``k`` of a sink writes its
    output and its delivery log to folders named by ``k``; a replay rewrites them.
    Messages already delivered by the sink (redeliveries) are skipped.
    """
    results: dict[str, StreamingQuery | Exception] = {}
    for sink in sinks:
        messages = envelope_messages(spark, source, max_files_per_trigger=max_files_per_trigger)

        def write_batch(batch: DataFrame, batch_id: int, s: str = sink) -> None:
            log_path = f"{out}/delivered/sink={s}"
            fresh = _undelivered(spark, batch, log_path, batch_id).persist()
            rows = parse_envelopes(fresh, ["msg_id", "arrived"])
            records = rows.where(F.col("reason").isNull()).drop("reason")
            mine = route_records(records, routes).where(F.col("sink") == F.lit(s)).persist()
            try:
                part = f"batch={batch_id}"
                delivered = mine.drop("sink", "arrived")
                if s == "messages":
                    envelopes = to_envelopes(delivered, DEFAULT_TOPIC)
                    envelopes.select("topic", "value").write.mode("overwrite").json(f"{out}/messages/{part}")
                elif s == "documents":
                    write_documents(delivered, f"{out}/documents/{part}", "overwrite")
                elif s == "points":
                    append_new_points(records_to_points(delivered), f"{out}/points")
                elif s == "console":
                    print_console(sample_envelopes(delivered, DEFAULT_TOPIC, console_limit), "stdout",
                                  console_limit)
                write_dated(mine.select("msg_id", "item", "measurement", "arrived", utc_date("arrived").alias("date")), log_path, batch_id)
            finally:
                mine.unpersist()
                fresh.unpersist()

        try:
            writer = (messages.writeStream.foreachBatch(write_batch)
                      .option("checkpointLocation", f"{checkpoint_root}/{sink}"))
            results[sink] = _trigger(writer, available_now, None).start()
        except Exception as err:
            results[sink] = err
    if wait:
        for sink, q in list(results.items()):
            if isinstance(q, StreamingQuery):
                try:
                    q.awaitTermination()
                except Exception as err:
                    results[sink] = err
    return results


def delivery_log(spark: SparkSession, out: str) -> DataFrame:
    """Every record delivered to a sink, from the fan-out's delivery folders."""
    log = spark.read.parquet(f"{out}/delivered")
    return log.select("sink", "msg_id", F.col("item").cast("int").alias("item"), "measurement")


# ---------------------------------------------------------------- inventory sync


def run_node_sync_stream(spark: SparkSession, points_source: str, nodes_root: str, checkpoint: str,
                         available_now: bool = True, wait: bool = True,
                         max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Keep the nodes table current from the points stream.

    Batch ``k`` publishes ``nodes_root/batch=k``: per node, the newer of the stored
    row and the batch's newest heartbeat, so an old heartbeat never replaces a newer row.
    """
    reader = spark.readStream.schema(schemas.POINTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(points_source).where(F.col("measurement") == F.lit("node"))
    nodes = SnapshotTable(spark, nodes_root, schemas.NODES)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nodes.publish(inv.sync_nodes(nodes.before(batch_id), batch).table, batch_id)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _finish([_trigger(writer, available_now, None).start()], wait)


def run_placement_sync_stream(spark: SparkSession, points_source: str, mapping_root: str,
                              applications_root: str, checkpoint: str, available_now: bool = True,
                              wait: bool = True,
                              max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Keep the mapping and applications tables current from the points stream.

    Each batch adds its distinct (instance, node_ip) pairs with both values
    non-empty, whatever their time.
    """
    reader = spark.readStream.schema(schemas.POINTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(points_source).where(F.col("measurement") == F.lit("application"))
    mapping = SnapshotTable(spark, mapping_root, schemas.MAPPING)
    apps = SnapshotTable(spark, applications_root, schemas.APPLICATIONS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        found = inv.placements(batch).persist()
        try:
            mapping.publish(inv.sync_mapping(mapping.before(batch_id), found).table, batch_id)
            apps.publish(inv.sync_applications(apps.before(batch_id), found).table, batch_id)
        finally:
            found.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _finish([_trigger(writer, available_now, None).start()], wait)


def current_table(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest published snapshot of a table kept by a sync stream."""
    return latest_snapshot(spark, root, schema)
