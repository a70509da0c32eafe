"""Rollup boundaries and fill, and inventory syncs, lookups and deletes on small built rows."""

from __future__ import annotations

import datetime as dt

from fleetlens import schemas
from fleetlens.functions.time import bucket_width, parse_duration
from fleetlens.operators import inventory as inv
from fleetlens.operators.rollups import application_rollup, downsample, node_rollup
from fleetlens.plans import inventory, rollups
from fleetlens.sinks.files import write_points

NOW = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)
UTC = dt.timezone.utc


def points_df(spark, rows):
    """Rows: (measurement, time, node_name, node_ip, instance, tags, value)."""
    return spark.createDataFrame(rows, schemas.POINTS)


def test_bucket_width_by_exact_lookback():
    assert bucket_width("1d") == "1m"
    assert bucket_width("24h") == "5m"
    assert bucket_width("90d") == "30m"
    assert parse_duration("2w") == dt.timedelta(days=14)
    for bad in ["", "1x", "1.5h", "-1d"]:
        try:
            parse_duration(bad)
        except ValueError:
            continue
        raise AssertionError(bad)


def test_lookback_bounds_and_fill(spark):
    rows = [("cpu", NOW - dt.timedelta(hours=1), "n", "ip", "idle", {}, 1.0),
            ("cpu", NOW, "n", "ip", "idle", {}, 2.0),
            ("cpu", NOW + dt.timedelta(seconds=1), "n", "ip", "idle", {}, 4.0),
            ("cpu", NOW - dt.timedelta(seconds=30), "n", "ip", "idle", {}, 6.0),
            ("cpu", NOW - dt.timedelta(seconds=30), "n", "ip", "idle", {}, 6.0),
            ("cpu", NOW - dt.timedelta(seconds=20), "n", "ip", "idle", {}, 9.0)]
    out = node_rollup(points_df(spark, rows), "cpu", "1h", NOW).collect()
    assert len(out) == 61
    assert [r.bucket for r in out] == sorted((r.bucket for r in out), reverse=True)
    values = {r.bucket.replace(tzinfo=UTC): r.value for r in out if r.value is not None}
    assert values == {NOW: 2.0, NOW - dt.timedelta(minutes=1): 7.5}


def test_null_tags_form_their_own_series(spark):
    t = NOW - dt.timedelta(minutes=5)
    rows = [("filesystem", t, "n", "ip", "used", {"mount_point": "/"}, 1.0),
            ("filesystem", t, "n", "ip", "used", None, 3.0),
            ("filesystem", t, "n", "ip", "used", {"mount_point": "/", "device_name": "d"}, 5.0)]
    out = node_rollup(points_df(spark, rows), "filesystem", "1h", NOW).where("value is not null").collect()
    assert [((r.mount_point, r.device_name), r.value) for r in out] == [
        ((None, None), 3.0), (("/", None), 1.0), (("/", "d"), 5.0)]


def test_unknown_rollup_measurement_is_an_error(spark):
    for m in ("node", "application", "gpu"):
        try:
            node_rollup(points_df(spark, []), m, "1h", NOW)
        except ValueError:
            continue
        raise AssertionError(m)


def test_single_node_rollup_treats_all_as_literal(spark):
    rows = [("cpu", NOW, "n", "ip", "idle", {}, 1.0)]
    assert node_rollup(points_df(spark, rows), "cpu", "1h", NOW, ip="all").count() == 0
    assert node_rollup(points_df(spark, rows), "cpu", "1h", NOW, ip="ip").count() == 61


def test_application_rollup_adds_across_nodes(spark):
    t = NOW - dt.timedelta(minutes=1)
    rows = [("application", t, "a", "ip1", "k", {}, 2.0), ("application", t, "b", "ip2", "k", {}, 3.0),
            ("application", t, "b", "ip2", "K", {}, 7.0)]
    out = application_rollup(points_df(spark, rows), "all", "k", "1h", NOW).where("value is not null")
    assert [(r.instance, r.value) for r in out.collect()] == [("k", 5.0)]


def heartbeat(t, ip, name, release, node_ip_tag=True):
    return ("node", t, name, ip, "heartbeat", {"os_release": release, "host_name": name}, 1.0)


def test_sync_nodes_newest_wins_and_rerun_changes_nothing(spark):
    t1, t2 = NOW - dt.timedelta(days=2), NOW - dt.timedelta(days=1)
    pts = points_df(spark, [heartbeat(t1, "ip", "a", "r1"), heartbeat(t2, "ip", "a", "r2"),
                            heartbeat(t2, "ip", "b", "r0"), heartbeat(t2, "", "x", "r9")])
    empty = inv.empty(spark, schemas.NODES)
    first = inv.sync_nodes(empty, pts)
    rows = first.table.collect()
    assert [(r.node_ip, r.node_name, r.os_release) for r in rows] == [("ip", "b", "r0")]
    assert first.rejects.count() == 1
    again = inv.sync_nodes(first.table, pts).table.collect()
    assert again == rows
    old = points_df(spark, [heartbeat(t1, "ip", "z", "old")])
    assert inv.sync_nodes(first.table, old).table.collect() == rows


def test_delete_keys_in_order(spark):
    apps = spark.createDataFrame([("a",), ("b",)], schemas.APPLICATIONS)
    applied = inv.delete_keys(apps, inv.key_list(spark, ["a", "a", "zz"]), "name")
    assert [r.name for r in applied.table.collect()] == ["b"]
    assert sorted((r.seq, r.reason) for r in applied.rejects.collect()) == [(1, "missing_row"), (2, "missing_row")]
    wiped = inv.delete_keys(apps, inv.key_list(spark, ["all", "b"]), "name")
    assert wiped.table.count() == 0
    assert [(r.seq, r.key) for r in wiped.rejects.collect()] == [(1, "b")]


def test_placements_and_mapping(spark):
    t = NOW - dt.timedelta(seconds=30)
    rows = [("application", t, "n", "ip", "a", {}, 1.0), ("application", t, "n", "ip", "b", {}, 1.0),
            ("application", t, "n", "", "c", {}, 1.0), ("application", t, "n", "ip", "", {}, 1.0),
            ("application", NOW - dt.timedelta(minutes=1), "n", "ip", "old", {}, 1.0),
            ("application", t, "n", "b@c", "a", {}, 1.0), ("application", t, "n", "c", "a@b", {}, 1.0)]
    pts = points_df(spark, rows)
    active = sorted(tuple(r) for r in inv.active_placements(pts, NOW).collect())
    assert active == [("b@c", "a"), ("c", "a@b"), ("ip", "a"), ("ip", "b")]
    mapping = inv.sync_mapping(inv.empty(spark, schemas.MAPPING), inv.placements(pts, NOW)).table
    got = {r.key: (r.instance, r.node_ip) for r in mapping.collect()}
    assert got["a@b@c"] == ("a@b", "c")
    assert inv.mapping_by_node(mapping, "all").count() == 0
    assert inv.mapping_by_node(mapping, "").count() == 0
    again = inv.sync_mapping(mapping, inv.placements(pts, NOW)).table
    assert sorted(again.collect()) == sorted(mapping.collect())


def test_search_is_an_unescaped_case_sensitive_regex(spark):
    apps = spark.createDataFrame([("abc",), ("a.c",), ("ABC",), ("xyz",)], schemas.APPLICATIONS)
    assert sorted(r.name for r in inv.search_applications(apps, "a.c").collect()) == ["a.c", "abc"]
    assert inv.search_applications(apps, "").count() == 4


def test_list_node_instances_gives_empty_lists(spark):
    rows = [("cpu", NOW, "n", "ip1", "idle", {}, 1.0), ("cpu", NOW, "n", "ip1", "instance", {}, 1.0),
            ("gpu", NOW, "n", "ip2", "util", {}, 1.0), ("application", NOW, "n", "ip1", "k", {}, 1.0)]
    got = {r.measurement: r.instances for r in inv.list_node_instances(points_df(spark, rows), "ip1").collect()}
    assert got == {"cpu": ["idle", "instance"], "gpu": []}


def test_get_nodes_reply_time(spark):
    nodes = spark.createDataFrame([("n", "ip") + (None,) * 8 + (NOW,)], schemas.NODES)
    got = inv.get_nodes(nodes, "all", NOW).collect()
    assert got[0].server_time == "2024-01-31T00:00:00.000000000Z"


def test_rollup_aggregates_of_host_measurements(spark):
    t = NOW - dt.timedelta(minutes=5)
    later = t + dt.timedelta(seconds=20)
    cards = [({"interface": "eth0"}, t, 1.0), ({"interface": "eth1"}, t, 2.0), ({"interface": "eth0"}, later, 6.0)]

    def values(measurement):
        rows = [(measurement, time, "n", "ip", "f", tags, value) for tags, time, value in cards]
        return [r.value for r in node_rollup(points_df(spark, rows), measurement, "1h", NOW).collect() if r.value is not None]

    assert values("net") == [9.0] and values("page") == [9.0]
    assert values("process") == [6.0]
    assert values("memory") == [3.0]
    assert values("interfaces") == [3.5, 2.0]


def test_fill_keeps_order_and_gaps_of_several_series(spark):
    minute = lambda m: NOW - dt.timedelta(minutes=m)
    rows = [("cpu", minute(m), "n", ip, "idle", {}, float(m))
            for ip, ms in ((None, [60 - 1, 3]), ("a", [0]), ("b", [10, 11, 30])) for m in ms]
    out = node_rollup(points_df(spark, rows), "cpu", "1h", NOW).collect()
    want = [(ip, minute(m), float(m) if m in ms else None)
            for ip, ms in ((None, [59, 3]), ("a", [0]), ("b", [10, 11, 30])) for m in range(61)]
    assert [(r.node_ip, r.bucket.replace(tzinfo=UTC), r.value) for r in out] == want


def test_reports_open_only_the_dates_of_their_lookback(spark, tmp_path):
    rows = [(m, NOW - dt.timedelta(days=d, seconds=1), "n", "ip", "f", {}, 1.0) for m in ("cpu", "application") for d in (0, 3)]
    write_points(points_df(spark, rows), str(tmp_path / "points.parquet"))
    for report in (rollups.cpu_last_day, inventory.recent_placements):
        plan = report(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
        assert "date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert inventory.recent_placements(spark, str(tmp_path)).count() == 1


def test_node_outages_within_and_across_days(spark):
    at = lambda s: NOW - dt.timedelta(days=1) + dt.timedelta(seconds=s)
    beats = {"a": [-90, -30, 30, 30, 90.5], "b": [86400 - 60], "": [0]}
    rows = [("node", at(s), "n", ip, "f", {}, None) for ip, times in beats.items() for s in times]
    rows.append(("node", at(90000), "n", "a", "f", {}, 1.0))    # after the report
    got = sorted((r.node_ip, r.last_seen.replace(tzinfo=UTC), r.back and r.back.replace(tzinfo=UTC), r.seconds)
                 for r in inv.node_outages(points_df(spark, rows), NOW).collect())
    assert got == [("a", at(30), at(90.5), 60.5), ("a", at(90.5), None, 86309.5)]


def test_downsample_counts_repeats_once_and_keeps_null_tags_apart(spark):
    rows = [("net", NOW, "n", "ip", "f", {"interface": "e"}, 1.0)] * 2 + [
        ("net", NOW + dt.timedelta(minutes=29), "m", "ip", "f", {"interface": "e"}, 4.0),
        ("net", NOW, "n", "ip", "f", None, 7.0), ("net", NOW, "n", "ip", "f", {}, None)]
    got = sorted((r.interface or "", r.samples, r.total, r.lowest, r.highest) for r in downsample(points_df(spark, rows)).collect())
    assert got == [("", 1, 7.0, 7.0, 7.0), ("e", 2, 5.0, 1.0, 4.0)]


def test_field_names_of_unknown_nodes_are_empty_lists(spark):
    rows = [("cpu", NOW, "n", "a", i, {}, None) for i in ("y", "x", "x")] + [("net", NOW, "n", "b", "z", {}, 1.0)]
    got = {(r.ip, r.measurement): r.instances for r in inv.list_instances_by_node(points_df(spark, rows), ["a", "all"]).collect()}
    assert got == {("a", "cpu"): ["x", "y"], ("a", "net"): [], ("all", "cpu"): [], ("all", "net"): []}
