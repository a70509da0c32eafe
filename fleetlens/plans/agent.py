"""Agent jobs: records routed to sinks, envelopes published, documents stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.time import bucket_start
from fleetlens.operators.counters import DEFAULT_TICK, counter_fields, counter_records, parse_counters, sum_counters
from fleetlens.operators.envelopes import sample_envelopes, to_envelopes
from fleetlens.operators.points import distinct_points, records_to_points
from fleetlens.operators.routing import (
    ACTIVE_INPUTS,
    EXAMPLE_ROUTES,
    check_routes,
    route_records,
    route_table,
)
from fleetlens.operators.shape import union_inputs
from fleetlens.plans.common import METRICS_TOPIC, prepare, table
from fleetlens.plans.ingest import all_host_records, envelope_records, page_records
from fleetlens.plugins import Input, Output, run_agent
from fleetlens.session import run_dir
from fleetlens.sinks.files import (
    print_console,
    publish_messages,
    read_documents,
    write_documents,
    write_points,
    write_snapshot,
)
from fleetlens.sinks.record_log import RecordLog
from fleetlens.sources.tables import read_counter_lines, table_path

# Envelopes the console sink prints per run; the rest are not fetched.
CONSOLE_LIMIT = 5


def routed_envelope_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records read from the topic, once per sink whose route lists their measurement."""
    check_routes(EXAMPLE_ROUTES, ACTIVE_INPUTS)
    records = envelope_records(spark, tables_dir)
    routed = route_records(records, route_table(spark, EXAMPLE_ROUTES))
    return routed.select("sink", "msg_id", "item", "measurement")


def published_host_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host records nested per node, measurement and time, published on the metrics topic."""
    prepare(spark)
    out = run_dir(spark, "published")
    records = all_host_records(spark, tables_dir)
    envelopes = write_snapshot(to_envelopes(records, METRICS_TOPIC), f"{out}/envelopes")
    publish_messages(envelopes, f"{out}/messages")
    return envelopes


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record read from the topic stored as a document, one folder per measurement."""
    records = envelope_records(spark, tables_dir)
    out = run_dir(spark, "documents")
    write_documents(records, f"{out}/documents")
    return read_documents(spark, f"{out}/documents")


def agent_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine inputs of the agent merged: eight host inputs and the counter input.

    Each input's records are labelled with its name; the host inputs are merged
    first and their repeats removed in one shuffle.
    """
    host = all_host_records(spark, tables_dir)
    sums = sum_counters(parse_counters(table(spark, tables_dir, "counter_lines")))
    return host.unionByName(union_inputs({"application": counter_records(sums)}))


def deliver(routed: DataFrame, out: str, console_limit: int = CONSOLE_LIMIT) -> None:
    """Write each sink's records: messages, documents, points and the console."""
    def for_sink(name: str) -> DataFrame:
        return routed.where(F.col("sink") == F.lit(name)).drop("sink")

    publish_messages(to_envelopes(for_sink("messages"), METRICS_TOPIC), f"{out}/messages")
    write_documents(for_sink("documents"), f"{out}/documents")
    write_points(distinct_points(records_to_points(for_sink("points"))), f"{out}/points")
    print_console(sample_envelopes(for_sink("console"), METRICS_TOPIC, console_limit), "stdout",
                  console_limit)


def agent_delivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the agent as configured and count what each sink received per measurement.

    Routes are checked before anything is read.  Merged records are stored once,
    then delivered to every routed sink.
    """
    prepare(spark)
    check_routes(EXAMPLE_ROUTES, ACTIVE_INPUTS)
    out = run_dir(spark, "agent")
    records = write_snapshot(agent_records(spark, tables_dir), f"{out}/records")
    routed = route_records(records, route_table(spark, EXAMPLE_ROUTES))
    deliver(routed, out)
    return (routed.groupBy("sink", "measurement")
            .agg(F.count(F.lit(1)).alias("records"), F.sum(F.size("field")).cast("long").alias("fields")))


def malformed_line_records(spark: SparkSession, settings: dict[str, str]) -> DataFrame:
    """An input that counts, per node and tick, the counter lines that cannot be read (``settings``: path)."""
    bad = counter_fields(read_counter_lines(spark, settings["path"])).where(F.col("increment").isNull())
    counts = bad.groupBy("node_ip", bucket_start("time", DEFAULT_TICK).alias("time")).agg(F.count("*").alias("lines"))
    return counts.select("time", F.create_map(F.lit("node_ip"), "node_ip").alias("tag"),
                         F.create_map(F.lit("lines"), F.col("lines").cast("double")).alias("field"))


def append_points(records: DataFrame, settings: dict[str, str]) -> None:
    """The built-in points output (``settings``: path)."""
    write_points(distinct_points(records_to_points(records)), settings["path"])


def plugin_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paging and malformed counter lines sent to the points table, the latter to an audit log as well.

    Counting malformed lines is a user-written input, the audit log a user-written output (a data source
    in Python).  Returns each record once per output that received it, the audit log's as read from it.
    """
    prepare(spark)
    spark.dataSource.register(RecordLog)
    folder = run_dir(spark, "plugins")
    run = run_agent(
        spark,
        inputs={"page": Input(lambda session, _: page_records(session, tables_dir)),
                "bad_counters": Input(malformed_line_records, {"path": table_path(tables_dir, "counter_lines")})},
        outputs={"points": Output(append_points, {"path": f"{folder}/points"}),
                 "audit": Output(RecordLog.name(), {"path": f"{folder}/audit"})},
        routes={"points": ("page", "bad_counters"), "audit": ("bad_counters",)}, folder=folder)
    if run.failures:
        raise RuntimeError(f"plugins failed: {run.failures}")
    received = {"points": run.delivered["points"], "audit": spark.read.schema(schemas.RECORDS).parquet(f"{folder}/audit")}
    rows = [records.select(F.lit(sink).alias("sink"), "measurement", "time", "tag", "field") for sink, records in received.items()]
    return rows[0].unionByName(rows[1])
