"""Streams over landed files equal the batch jobs, also when stopped and restarted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import inventory as inv
from fleetlens.operators.counters import counter_points, parse_counters, sum_counters
from fleetlens.operators.points import distinct_points, host_points, records_to_points
from fleetlens.operators.routing import EXAMPLE_ROUTES, route_records, route_table
from fleetlens.operators.shape import SHIPPED_DEVICE_INCLUDE, filter_devices
from fleetlens.sources.envelopes import read_envelopes
from fleetlens.sources.tables import read_counter_lines, read_table
from fleetlens.streaming import jobs
from fleetlens.streaming.snapshots import stored_points


def land_parts(df, folder, parts):
    """Write ``df`` to ``folder`` as ``parts`` files in stored order; returns writer callbacks."""
    ordered = df.withColumn("_pos", F.monotonically_increasing_id())
    bounds = ordered.approxQuantile("_pos", [i / parts for i in range(1, parts)], 0.0)
    part = F.lit(0)
    for b in bounds:
        part = part + F.when(F.col("_pos") > F.lit(b), 1).otherwise(0)
    ordered = ordered.withColumn("_part", part)

    def land(k):
        ordered.where(F.col("_part") == k).drop("_pos", "_part").coalesce(1).write.mode("append").parquet(folder)
    return land


def same_rows(a, b, map_col=None):
    if map_col:
        a = a.withColumn(map_col, F.array_sort(F.map_entries(map_col)))
        b = b.withColumn(map_col, F.array_sort(F.map_entries(map_col)))
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_counter_stream_emits_closed_ticks_once_across_restart(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    sec = lambda s: t0 + dt.timedelta(seconds=s)
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = [(sec(1), "n", "ip", "a|1"), (sec(12), "n", "ip", "a|2"), (sec(13), "n", "ip", "b|x")]
    second = [(sec(200), "n", "ip", "a|4"), (sec(5), "n", "ip", "a|100")]   # the second row is late
    closing = [(sec(100000), None, "", "")]
    for rows in (first, second):
        spark.createDataFrame(rows, schemas.COUNTER_LINES).coalesce(1).write.mode("append").parquet(source)
    jobs.run_counter_stream(spark, source, out, ckpt)
    spark.createDataFrame(closing, schemas.COUNTER_LINES).write.mode("append").parquet(source)
    jobs.run_counter_stream(spark, source, out, ckpt)
    got = sorted((r.time.second + 60 * r.time.minute, r.counter, int(r.value))
                 for r in spark.read.parquet(out).collect())
    # The line at second 5 came after one at second 200: it is late and may be counted or dropped.
    assert got in ([(0, "a", 1), (10, "a", 2), (200, "a", 4)], [(0, "a", 101), (10, "a", 2), (200, "a", 4)])


def test_counter_points_are_stored_once_across_restart(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    source, out, ckpt = (str(tmp_path / name) for name in ("src", "out", "ckpt"))
    # The first batch closes no tick; the last line, which is malformed, closes all.
    for seconds, line in ((1, "a|1"), (2, "a|2"), (15, "|3"), (100000, "")):
        row = (t0 + dt.timedelta(seconds=seconds), "n", "ip", line)
        spark.createDataFrame([row], schemas.COUNTER_LINES).coalesce(1).write.mode("append").parquet(source)
        jobs.run_counter_point_stream(spark, source, out, ckpt)
    got = sorted((r.measurement, r.time.second, r.instance, r.tags, r.value) for r in stored_points(spark, out).collect())
    batch = counter_points(sum_counters(parse_counters(read_counter_lines(spark, source))))
    assert got == sorted((r.measurement, r.time.second, r.instance, r.tags, r.value) for r in batch.collect())
    assert ("application", 0, "a", {}, 3.0) in got


def test_envelope_stream_equals_batch_after_restart(spark, sf001, tmp_path):
    envelopes = read_table(spark, sf001, "envelopes")
    source, pts, quar, ckpt = (str(tmp_path / n) for n in ("src", "pts", "quar", "ckpt"))
    land = land_parts(envelopes, source, 3)
    land(0)
    land(1)
    jobs.run_envelope_stream(spark, source, pts, quar, ckpt)
    land(2)
    jobs.run_envelope_stream(spark, source, pts, quar, ckpt)
    batch = distinct_points(records_to_points(read_envelopes(envelopes).records))
    same_rows(stored_points(spark, pts), batch, "tags")


def test_host_streams_equal_batch_after_restart(spark, sf001, tmp_path):
    tables = {"filesystem": "filesystem_samples", "net": "net_samples"}
    sources = {m: str(tmp_path / t) for m, t in tables.items()}
    landers = {m: land_parts(read_table(spark, sf001, t), sources[m], 2) for m, t in tables.items()}
    pts, ckpt = str(tmp_path / "pts"), str(tmp_path / "ckpt")
    for land in landers.values():
        land(0)
    jobs.run_host_streams(spark, sources, pts, ckpt)
    for land in landers.values():
        land(1)
    jobs.run_host_streams(spark, sources, pts, ckpt)
    fs = filter_devices(read_table(spark, sf001, "filesystem_samples"), SHIPPED_DEVICE_INCLUDE)
    batch = host_points(fs, "filesystem").unionByName(host_points(read_table(spark, sf001, "net_samples"), "net"))
    same_rows(stored_points(spark, pts), batch, "tags")


def test_sync_streams_equal_batch_and_replay_is_harmless(spark, sf001, tmp_path):
    points = read_table(spark, sf001, "points")
    source = str(tmp_path / "src")
    land = land_parts(points, source, 3)
    for k in range(3):
        land(k)
    nodes_root, ckpt_n = str(tmp_path / "nodes"), str(tmp_path / "ckpt_n")
    jobs.run_node_sync_stream(spark, source, nodes_root, ckpt_n)
    batch_nodes = inv.sync_nodes(inv.empty(spark, schemas.NODES), points).table
    same_rows(jobs.current_table(spark, nodes_root, schemas.NODES), batch_nodes)
    mapping_root, apps_root, ckpt_p = (str(tmp_path / n) for n in ("mapping", "apps", "ckpt_p"))
    jobs.run_placement_sync_stream(spark, source, mapping_root, apps_root, ckpt_p)
    batch_mapping = inv.sync_mapping(inv.empty(spark, schemas.MAPPING), inv.placements(points)).table
    same_rows(jobs.current_table(spark, mapping_root, schemas.MAPPING), batch_mapping)
    # Landing the same rows again (a replayed delivery) changes nothing.
    land(0)
    jobs.run_node_sync_stream(spark, source, nodes_root, ckpt_n)
    same_rows(jobs.current_table(spark, nodes_root, schemas.NODES), batch_nodes)


def test_fanout_delivers_each_record_once_per_sink(spark, sf001, tmp_path):
    envelopes = read_table(spark, sf001, "envelopes")
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land = land_parts(envelopes, source, 2)
    routes = route_table(spark, EXAMPLE_ROUTES)
    land(0)
    first = jobs.run_fanout_streams(spark, source, routes, out, ckpt)
    land(1)
    second = jobs.run_fanout_streams(spark, source, routes, out, ckpt)
    assert not [r for r in list(first.values()) + list(second.values()) if isinstance(r, Exception)]
    batch = route_records(read_envelopes(envelopes).records, routes).select("sink", "msg_id", "item", "measurement")
    same_rows(jobs.delivery_log(spark, out), batch)


def test_failing_sink_does_not_stop_the_others(spark, sf001, tmp_path, monkeypatch):
    def broken(*args, **kwargs):
        raise RuntimeError("console unavailable")

    monkeypatch.setattr(jobs, "print_console", broken)
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land = land_parts(read_table(spark, sf001, "envelopes"), source, 2)
    land(0)
    land(1)
    results = jobs.run_fanout_streams(spark, source, route_table(spark, EXAMPLE_ROUTES), out, ckpt)
    assert isinstance(results["console"], Exception)
    assert all(not isinstance(results[s], Exception) for s in ("messages", "documents", "points"))
    delivered = {r.sink for r in jobs.delivery_log(spark, out).select("sink").distinct().collect()}
    assert delivered == {"messages", "documents", "points"}


def test_host_stream_repeated_rows_in_later_batch_add_nothing(spark, sf001, tmp_path):
    samples = read_table(spark, sf001, "page_samples")
    source, pts, ckpt = str(tmp_path / "src"), str(tmp_path / "pts"), str(tmp_path / "ckpt")
    land = land_parts(samples, source, 2)
    land(0)
    land(1)
    jobs.run_host_streams(spark, {"page": source}, pts, ckpt)
    land(0)
    jobs.run_host_streams(spark, {"page": source}, pts, ckpt)
    same_rows(stored_points(spark, pts), host_points(samples, "page"), "tags")
