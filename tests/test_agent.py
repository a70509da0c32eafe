"""The agent run: routes checked first, every routed sink written, counts per sink."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.operators.points import distinct_points, records_to_points
from fleetlens.operators.routing import (
    ACTIVE_INPUTS,
    EXAMPLE_ROUTES,
    RouteError,
    check_routes,
    route_records,
    route_table,
)
from fleetlens.plans.agent import agent_records, deliver
from fleetlens.sinks.files import read_points


def test_route_checks():
    check_routes(EXAMPLE_ROUTES, ACTIVE_INPUTS)
    for routes in ({"points": ("gpu",)}, {"points": {"cpu": False, "node": False}}):
        try:
            check_routes(routes, ACTIVE_INPUTS)
        except RouteError:
            continue
        raise AssertionError(routes)
    check_routes({"points": {}}, ACTIVE_INPUTS)


def test_sink_without_routes_gets_nothing(spark):
    recs = spark.createDataFrame([("cpu", None, {}, {"idle": 1.0}), ("gpu", None, {}, {"u": 1.0})],
                                 "measurement string, time timestamp, tag map<string,string>, "
                                 "field map<string,double>")
    routed = route_records(recs, route_table(spark, {"points": ("cpu",), "console": {}}))
    assert [(r.sink, r.measurement) for r in routed.collect()] == [("points", "cpu")]


def test_agent_delivers_every_routed_record(spark, sf001, tmp_path):
    records = agent_records(spark, sf001)
    routed = route_records(records, route_table(spark, EXAMPLE_ROUTES)).persist()
    deliver(routed, str(tmp_path))
    assert (tmp_path / "messages" / "topic=fleet_metrics").is_dir()
    assert sorted(p.name for p in (tmp_path / "documents").iterdir() if p.is_dir()) == ["measurement=node"]
    stored = read_points(spark, str(tmp_path / "points"))
    want = distinct_points(records_to_points(routed.where(F.col("sink") == "points").drop("sink")))
    assert stored.count() == want.count()
    per_sink = {(r.sink, r.measurement) for r in routed.select("sink", "measurement").distinct().collect()}
    expected = {(s, m) for s, ms in EXAMPLE_ROUTES.items() for m in ms}
    assert per_sink == expected
    counts = {r.measurement: r.n for r in records.groupBy("measurement").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in routed.groupBy("sink", "measurement").agg(F.count(F.lit(1)).alias("n")).collect():
        assert r.n == counts[r.measurement]
