"""Reports on the points history, on small tables that the tests make up."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import analysis
from fleetlens.operators.points import missing_points
from fleetlens.plans import analysis as plans
from fleetlens.plans import ingest
from fleetlens.plans.common import REPORT_TIME
from fleetlens.sinks.files import read_points, write_points

POINTS = "measurement string, time timestamp, node_name string, node_ip string, instance string, tags map<string,string>, value double"
START = dt.datetime(2024, 1, 20, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def utc(moment: dt.datetime | None) -> dt.datetime | None:
    return moment and moment.replace(tzinfo=dt.timezone.utc)


def table(spark, rows):
    return spark.createDataFrame(rows, POINTS)


def test_medians_equal_sorted_middles(spark):
    draw = random.Random(2)
    series = {"many": [draw.randint(0, 900) / 4 for _ in range(5001)], "even": [1.0, 2.0, 4.0, 9.0], "one": [7.0], "equal": [3.0] * 50,
              "halves": [0.0] * 10 + [5.0] * 10, None: [2.0, 1.0]}
    rows = [((name,), v, 1) for name, values in series.items() for v in values]
    got = {r.series.s: r.median for r in analysis.medians(spark.createDataFrame(rows, "series struct<s:string>, value double, n long")).collect()}
    assert got == {name: statistics.median(values) for name, values in series.items()}


def test_unusual_readings_stand_out_of_their_series(spark):
    cpu = [("cpu", at(i), "n", "a", "idle", {}, 50.0 + i % 3) for i in range(30)] + [("cpu", at(99), "n", "a", "idle", {}, 3.0)] * 2
    flat = [("net", at(i), "n", "a", "in", {"interface": "e0"}, 5.0) for i in range(9)] + [("net", at(50), "n", "a", "in", {"interface": "e0"}, 6.0)]
    other = [("net", at(1), "n", "a", "in", None, 900.0), ("node", at(1), "n", "a", "up", {}, 9.0), ("cpu", at(2), "n", "a", "idle", {}, None)]
    got = analysis.unusual_readings(table(spark, cpu + flat + other)).collect()
    assert sorted((r.measurement, r.interface, utc(r.time), r.value, r.usual, r.spread) for r in got) == [
        ("cpu", None, at(99), 3.0, 51.0, 1.0), ("net", "e0", at(50), 6.0, 5.0, 0.0)]
    assert analysis.unusual_readings(table(spark, [])).count() == 0


def test_disk_forecast_by_kind_of_trend(spark):
    now = at(240)
    def mount(name, values, hours=24):
        return [("filesystem", at(hours * i), "n", "a", "available", {"mount_point": name} if name else None, v) for i, v in enumerate(values)]
    rows = (mount("/shrinks", [1000.0 - 50 * i for i in range(11)]) + mount("/grows", [10.0, 20.0, 30.0]) + mount("/still", [7.0, 7.0, 7.0])
            + mount("/gone", [300.0, 200.0, 100.0]) + mount(None, [5.0]) + mount("/tie", [9.0, 4.0], hours=0)
            + [("filesystem", at(1), "n", "a", "used", {"mount_point": "/used"}, 1.0)] + mount("/grows", [10.0]))
    got = {r.mount_point: (r.available, *(x if x is None else round(x, 6) for x in (r.per_day, r.days_left))) for r in analysis.disk_forecast(table(spark, rows), "30d", now).collect()}
    assert got == {"/shrinks": (500.0, -50.0, 10.0), "/grows": (30.0, 10.0, None), "/still": (7.0, 0.0, None), "/gone": (100.0, -100.0, 0.0),
                   None: (5.0, None, None), "/tie": (4.0, None, None)}


def test_node_history_has_a_row_for_each_change(spark):
    def beat(hours, release, ip="a", name="n"):
        return ("node", at(hours), name, ip, "up", {"os_release": release} if release else {}, None)
    rows = [beat(0, "1"), beat(1, "1", name="m"), beat(30, "1"), beat(31, "2"), beat(31, "1"), beat(60, "2"), beat(61, None), beat(80, "1"),
            beat(5, "9", "b"), beat(5, "9", ""), ("node", at(6), "n", "b", "up", None, 1.0)]
    random.Random(1).shuffle(rows)
    got = sorted((r.node_ip, utc(r.valid_from), r.os_release, utc(r.valid_to)) for r in analysis.node_history(table(spark, rows)).collect())
    assert got == [("a", at(0), "1", at(31)), ("a", at(31), "2", at(61)), ("a", at(61), None, at(80)), ("a", at(80), "1", None), ("b", at(5), "9", None)]


def test_correlations_of_hourly_values(spark):
    rows = []
    for hour, (orders, idle) in enumerate([(10, 80), (20, 60), (30, 40), (5, 90)]):
        rows += [("application", at(hour), "n", "a", "orders", {}, orders / 2), ("application", at(hour + 0.5), "n", "a", "orders", {}, orders / 2)]
        rows += [("cpu", at(hour), "n", "a", "idle", {}, idle - 1.0), ("cpu", at(hour + 0.2), "n", "a", "idle", {}, idle + 1.0)] * 2
        rows += [("process", at(hour), "n", "a", "total", {}, 0.1 * (hour == 9)), ("cpu", at(hour), "n", "", "idle", {}, 1.0), ("gpu", at(hour), "n", "a", "load", {}, 1.0)]
    got = {tuple(r) for r in analysis.counter_correlations(table(spark, rows)).collect()}
    assert got == {("orders", "cpu", "idle", 4, -1.0), ("orders", "process", "total", 4, None)}


def test_missing_points_by_series_and_second(spark):
    def point(seconds, value=1.0, ip="a", tags=None):
        return ("net", at(0) + dt.timedelta(seconds=seconds), "n", ip, "in", tags, value)
    stored = table(spark, [point(0.7), point(1, None), point(3, tags={"interface": "e0"}), point(5, tags={"state": "up"})] * 2)
    found = table(spark, [point(0, 9.0), point(1), point(3), point(3, 2.0), point(5), point(0, ip="A")])
    got = sorted((r.node_ip, (utc(r.time) - START).seconds, r.value) for r in missing_points(found, stored).collect())
    assert got == [("A", 0, 1.0), ("a", 1, 1.0), ("a", 3, 1.0), ("a", 3, 2.0)]


def test_a_second_refill_appends_nothing(spark, sf001, tmp_path):
    store = str(tmp_path / "points")
    found = ingest.envelopes_to_points(spark, sf001)
    write_points(found.where("measurement != 'cpu'"), store)
    held = read_points(spark, store).count()
    assert ingest.refill_points(spark, sf001, store).count() == found.where("measurement = 'cpu'").count() > 0
    assert ingest.refill_points(spark, sf001, store).count() == 0 and read_points(spark, store).count() == found.count() > held


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_disk_trends_equal_fitted_lines(spark, data_root, tables):
    points = spark.read.parquet(f"{data_root}/{tables}/points.parquet").where("measurement = 'filesystem' and instance = 'available' and value is not null")
    points = points.where((F.col("time") <= F.lit(REPORT_TIME)) & (F.col("time") > F.lit(REPORT_TIME - dt.timedelta(days=30))))
    mounts = {}
    for r in points.collect():
        mounts.setdefault((r.node_ip, *((r.tags or {}).get(t) for t in ("mount_point", "device_name"))), set()).add((utc(r.time), r.value))
    got = {tuple(r)[:3]: r for r in plans.disks_filling_up(spark, f"{data_root}/{tables}").collect()}
    assert got.keys() == mounts.keys() and got
    for key, readings in mounts.items():
        day = np.array([(t - REPORT_TIME).total_seconds() / 86400 for t, _ in readings])
        if len(set(day)) > 1:
            slope, end = np.polyfit(day, [v for _, v in readings], 1)
            assert np.isclose(got[key].per_day, slope if abs(slope) >= 1 else 0, rtol=1e-6, atol=1e-3)
            assert got[key].days_left is None if slope > -1 else np.isclose(got[key].days_left, max(0, -end / slope), rtol=1e-6)
