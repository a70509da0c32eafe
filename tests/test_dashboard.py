"""Rollups of all measurements at once, counter totals by module, and the catalog audit, on small tables."""

from __future__ import annotations

import datetime as dt

from fleetlens import schemas
from fleetlens.operators import rollups
from fleetlens.operators.catalog import audit_catalog
from tests.conftest import rows_of

NOW = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)


def at(minute: int, second: int = 0) -> dt.datetime:
    """A time in the hour before NOW."""
    return NOW - dt.timedelta(hours=1) + dt.timedelta(minutes=minute, seconds=second)


def point(measurement, time, ip, instance, value, **tags):
    return (measurement, time, "n", ip, instance, tags, value)


POINTS = [
    point("cpu", at(0), "a", "idle", 9.0),  # on the strict lower bound
    point("cpu", at(0, 1), "a", "idle", 1.0),
    point("cpu", at(0, 59), "a", "idle", 4.0),
    point("cpu", NOW, "a", "idle", 7.0),
    point("cpu", NOW + dt.timedelta(seconds=1), "a", "idle", 50.0),
    point("cpu", at(5), "a", "user", None),
    point("process", at(3), "a", "total", 5.0), point("process", at(3, 9), "a", "total", 3.0),
    point("net", at(3), "a", "rx", 5.0, interface="eth0"), point("net", at(3), "a", "rx", 6.0, interface="eth1"),
    point("interfaces", at(3), "a", "speed", 5.0, interface="eth0"), point("interfaces", at(3), "a", "speed", 7.0),
    point("filesystem", at(3), "a", "free", 5.0, mount_point="/", device_name="sda", interface="x"),
    point("application", at(3), "", "", -2.0), point("application", at(3, 1), "", "", 2.0),
    point("node", at(3), "a", "heartbeat", 1.0), point("gpu", at(3), "a", "heat", 1.0),
]


def test_dashboard_rolls_up_each_measurement_by_its_own_aggregate(spark):
    rows = rows_of(rollups.dashboard_rollup(spark.createDataFrame(POINTS, schemas.POINTS), "1h", NOW))
    series = {r[:6] for r in rows}
    assert len(rows) == 61 * len(series)
    got = {(*r[:6], (r[6] - at(0).replace(tzinfo=None)).seconds // 60): r[7] for r in rows if r[7] is not None}
    assert got == {
        ("cpu", "a", "idle", None, None, None, 0): 2.5, ("cpu", "a", "idle", None, None, None, 60): 7.0,
        ("process", "a", "total", None, None, None, 3): 5.0, ("net", "a", "rx", None, None, None, 3): 11.0,
        ("interfaces", "a", "speed", None, None, "eth0", 3): 5.0, ("interfaces", "a", "speed", None, None, None, 3): 7.0,
        ("filesystem", "a", "free", "/", "sda", None, 3): 5.0, ("application", "", "", None, None, None, 3): 0.0,
    }


def test_parts_of_points_merge_to_the_parts_of_all(spark):
    width = dt.timedelta(minutes=1)
    halves = [rollups.bucket_parts(spark.createDataFrame(POINTS[i::2], schemas.POINTS), width) for i in (0, 1)]
    whole = rollups.bucket_parts(spark.createDataFrame(POINTS, schemas.POINTS), width)
    merged = rollups.merge_parts(halves[0].unionByName(halves[1]))
    assert sorted(map(str, rows_of(merged))) == sorted(map(str, rows_of(whole)))


MODULES = [("p", "s", "m1", ["x", "x", "", None, "silent"]), ("p", "s", "m2", ["x", "X "]), ("q", "lost", "m3", [])]


def test_module_rollup_gives_a_listed_counter_to_each_module(spark):
    points = [point("application", at(1), "a", "x", 2.0), point("application", at(1), "a", "x", 2.0),
              point("application", at(1, 30), "b", "x", 3.0), point("application", at(1), "", "", 4.0),
              point("application", at(1), "a", "unlisted", 1.0), point("application", at(0), "a", "X ", 1.0)]
    rows = rows_of(rollups.module_rollup(spark.createDataFrame(MODULES, schemas.MODULES),
                                         spark.createDataFrame(points, schemas.POINTS), "1h", NOW))
    assert len(rows) == 3 * 61
    minute = at(1).replace(tzinfo=None)
    assert {r for r in rows if r[5] is not None} == {
        ("p", "s", "m1", "x", minute, 5.0), ("p", "s", "m2", "x", minute, 5.0), ("p", "s", "m1", "", minute, 4.0)}


def test_audit_finds_lost_parents_and_counters_without_a_partner(spark):
    found = audit_catalog(
        spark.createDataFrame([("p",)], schemas.PROJECTS), spark.createDataFrame([("p", "s"), ("gone", "s2")], schemas.SERVICES),
        spark.createDataFrame(MODULES, schemas.MODULES), spark.createDataFrame([("x",), ("x",), ("",), ("new",)], "instance string"))
    assert sorted(rows_of(found), key=str) == sorted([
        ("missing_project", "gone", "s2", None, None), ("missing_service", "q", "lost", "m3", None),
        ("unseen_instance", "p", "s", "m1", ""), ("unseen_instance", "p", "s", "m1", "silent"),
        ("unseen_instance", "p", "s", "m2", "X "), ("unlisted_instance", None, None, None, "new")], key=str)


def test_audit_of_an_empty_catalog_lists_every_reported_counter(spark):
    empty = [spark.createDataFrame([], s) for s in (schemas.PROJECTS, schemas.SERVICES, schemas.MODULES)]
    assert rows_of(audit_catalog(*empty, spark.createDataFrame([("x",)], "instance string"))) == [
        ("unlisted_instance", None, None, None, "x")]
