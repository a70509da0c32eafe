"""File sinks round-trip, and bounded scans of the points table prune date folders."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.sinks.files import (
    documents,
    publish_messages,
    read_documents,
    read_points,
    write_documents,
    write_points,
    write_snapshot,
)
from fleetlens.sources.tables import scan_points

UTC = dt.timezone.utc
T = [dt.datetime(2024, 1, d, 12, tzinfo=UTC) for d in (1, 2, 3)]


def sample_points(spark):
    rows = [("cpu", T[0], "n", "ip", "idle", {}, 1.0), ("net", T[1], None, "ip", "rx", {"interface": "eth0"}, 2.0),
            ("cpu", T[2], "n", "", "idle", None, None)]
    return spark.createDataFrame(rows, schemas.POINTS)


def keyed(df):
    return df.withColumn("tags", F.array_sort(F.map_entries("tags")))


def test_points_round_trip(spark, tmp_path):
    pts = sample_points(spark)
    write_points(pts, str(tmp_path / "points"))
    back = read_points(spark, str(tmp_path / "points"))
    assert keyed(back).exceptAll(keyed(pts)).count() == 0 and back.count() == 3
    dates = sorted(p.name for p in (tmp_path / "points" / "measurement=cpu").iterdir() if p.is_dir())
    assert dates == ["date=2024-01-01", "date=2024-01-03"]


def test_bounded_scan_prunes_dates(spark, tmp_path):
    write_points(sample_points(spark), str(tmp_path / "points"))
    scan = scan_points(spark, str(tmp_path / "points"), "cpu", since=T[1], until=T[2])
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "date" in plan.split("PartitionFilters")[1][:200]
    assert [r.time.replace(tzinfo=UTC) for r in scan.collect()] == [T[2]]


def test_documents_round_trip(spark, tmp_path):
    recs = spark.createDataFrame([("node", T[0], {"node_name": "n", "node_ip": "ip"}, {"heartbeat": 1.0}),
                                  ("node", T[0], {"node_name": "n", "node_ip": "ip"}, {"heartbeat": 1.0})],
                                 schemas.RECORDS)
    write_documents(recs, str(tmp_path / "docs"))
    schema = "node string, ip string, info struct<time:timestamp,tag:map<string,string>,field:map<string,double>>"
    back = spark.read.schema(schema).json(str(tmp_path / "docs" / "measurement=node"))
    assert back.count() == 2
    row = back.first()
    assert (row.node, row.ip, row.info.field) == ("n", "ip", {"heartbeat": 1.0})
    assert documents(recs).columns == ["measurement", "node", "ip", "info"]


def test_messages_round_trip(spark, tmp_path):
    msgs = spark.createDataFrame([("fleet_metrics", '{"name":"cpu","version":1,"data":[]}')], "topic string, value string")
    publish_messages(msgs, str(tmp_path / "msgs"))
    back = spark.read.json(str(tmp_path / "msgs"))
    assert [(r.topic, json.loads(r.value)["name"]) for r in back.collect()] == [("fleet_metrics", "cpu")]


def test_snapshot_refuses_to_overwrite(spark, tmp_path):
    df = spark.createDataFrame([("p",)], schemas.PROJECTS)
    write_snapshot(df, str(tmp_path / "snap"))
    try:
        write_snapshot(df, str(tmp_path / "snap"))
    except Exception:
        return
    raise AssertionError("a snapshot folder was written twice")


def test_points_read_back_with_their_measurement_names(spark, tmp_path):
    from fleetlens import schemas
    from fleetlens.sinks.files import read_points, write_points

    time = dt.datetime(2024, 1, 1, 12)
    rows = [(name, time, "n", "1.1.1.1", "idle", {}, 1.0) for name in ("", "007", "7")]
    write_points(spark.createDataFrame(rows, schemas.POINTS), str(tmp_path / "points"))
    assert sorted(r.measurement for r in read_points(spark, str(tmp_path / "points")).collect()) == ["", "007", "7"]


def test_points_are_appended_after_a_first_batch_without_any(spark, tmp_path):
    from fleetlens import schemas
    from fleetlens.sinks.files import read_points
    from fleetlens.streaming.snapshots import append_new_points

    path, time = str(tmp_path / "points"), dt.datetime(2024, 1, 1, 12)
    append_new_points(spark.createDataFrame([], schemas.POINTS), path)
    (tmp_path / "points" / "_temporary" / "0").mkdir(parents=True, exist_ok=True)
    some = spark.createDataFrame([("cpu", time, "n", "1.1.1.1", "idle", {}, 1.0)], schemas.POINTS)
    append_new_points(some, path)
    append_new_points(some, path)
    assert read_points(spark, path).count() == 1


def test_stored_documents_keep_times_and_names(spark, tmp_path):
    time = dt.datetime(2024, 1, 2, 3, 4, 5, 123456, tzinfo=dt.timezone.utc)
    rows = [(m, time, {"node_name": "n", "k": "1.50"}, {"f": 0.1, "g": None}) for m in ("", "007", "cpu", "cpu")]
    records = spark.createDataFrame(rows, "measurement string, time timestamp, tag map<string,string>, field map<string,double>")
    write_documents(records, str(tmp_path / "docs"))
    stored = read_documents(spark, str(tmp_path / "docs"))
    assert sorted(stored.collect(), key=str) == sorted(documents(records).collect(), key=str)
