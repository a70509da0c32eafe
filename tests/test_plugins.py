"""User-written inputs and outputs: settings, routes, and going on after a failure."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader

from fleetlens import schemas
from fleetlens.operators.routing import RouteError
from fleetlens.plans.agent import append_points, malformed_line_records
from fleetlens.plugins import Input, Output, run_agent
from fleetlens.sinks.files import read_points
from fleetlens.sinks.record_log import RecordLog
from tests.conftest import rows_of

T0 = dt.datetime(2024, 1, 1, 0, 0, 10, tzinfo=dt.timezone.utc)
RECORD = "measurement string, time timestamp, tag map<string,string>, field map<string,double>"


def steady(spark, settings):
    """One record whose own measurement name is to be replaced by the configured one."""
    return spark.createDataFrame([("mine", T0, {"node_ip": settings["ip"]}, {"v": 1.0})], RECORD)


def broken(*_):
    raise OSError("no such device")


class Ticks(DataSource):
    """A Python data source of as many records as its option ``count`` says."""

    @classmethod
    def name(cls):
        return "ticks"

    def schema(self):
        return "time timestamp, tag map<string,string>, field map<string,double>"

    def reader(self, schema):
        count = int(self.options["count"])

        class Reader(DataSourceReader):
            def read(self, partition):
                for i in range(count):
                    yield dt.datetime(2024, 1, 1, 0, 0, i), {"node_ip": "t"}, {"i": float(i)}

        return Reader()


def test_plugins_get_settings_and_failures_do_not_stop_others(spark, tmp_path):
    for source in (Ticks, RecordLog):
        spark.dataSource.register(source)
    got = {}
    run = run_agent(
        spark,
        inputs={"steady": Input(steady, {"ip": "a"}), "broken": Input(broken), "ticks": Input("ticks", {"count": "3"})},
        outputs={"bad": Output(broken), "log": Output("record_log", {"path": f"{tmp_path}/log"}),
                 "points": Output(append_points, {"path": f"{tmp_path}/points"}),
                 "mine": Output(lambda records, settings: got.update(settings, rows=records.count()), {"key": "k"}),
                 "unrouted": Output(broken)},
        routes={"bad": ("steady",), "log": ("steady", "ticks"), "points": {"steady": True, "ticks": False},
                "mine": ("broken", "ticks")}, folder=f"{tmp_path}/run")
    assert [(f.kind, f.name) for f in run.failures] == [("input", "broken"), ("output", "bad")]
    assert all("no such device" in f.error for f in run.failures)
    assert got == {"key": "k", "rows": 3} and set(run.delivered) == {"log", "points", "mine"}
    logged = rows_of(spark.read.schema(schemas.RECORDS).parquet(f"{tmp_path}/log"))
    assert sorted(r[0] for r in logged) == ["steady", "ticks", "ticks", "ticks"]
    assert [(p[0], p[3], p[4], p[6]) for p in rows_of(read_points(spark, f"{tmp_path}/points"))] == [("steady", "a", "v", 1.0)]


def test_routes_are_checked_before_any_input_runs(spark, tmp_path):
    started = []
    with pytest.raises(RouteError):
        run_agent(spark, {"a": Input(lambda *_: started.append(1))}, {}, {"out": ("other",)}, str(tmp_path))
    assert not started


def test_malformed_lines_are_counted_by_node_and_tick(spark, tmp_path):
    # Made-up datagrams; repeats of a malformed one count each time.
    lines = [(T0, "n", "a", "bad"), (T0, "n", "a", "bad"), (T0 + dt.timedelta(seconds=9), None, "a", "k|1.5"),
             (T0 + dt.timedelta(seconds=10), "n", "a", "k|"), (T0, "n", "b", "k|1")]
    spark.createDataFrame(lines, schemas.COUNTER_LINES).write.parquet(f"{tmp_path}/lines")
    found = rows_of(malformed_line_records(spark, {"path": f"{tmp_path}/lines"}))
    naive = T0.replace(tzinfo=None)
    assert sorted(found) == [(naive, (("node_ip", "a"),), (("lines", 3.0),)),
                             (naive + dt.timedelta(seconds=10), (("node_ip", "a"),), (("lines", 1.0),))]
