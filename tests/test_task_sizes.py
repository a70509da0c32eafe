"""Tasks that hold their rows in memory get a bounded number of them, however many there are in all."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import points as ops
from fleetlens.operators import shape
from fleetlens.plans import dashboard
from fleetlens.sources import envelopes
from fleetlens.streaming import rollups

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def largest_task(rows) -> int:
    return max(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())


@pytest.fixture
def many(spark):
    """Points of one node, one a second."""
    rows = [("cpu", T0 + dt.timedelta(seconds=i), "n", "a", f"f{i % 50}", {}, float(i)) for i in range(2000)]
    return spark.createDataFrame(rows, schemas.POINTS)


def test_points_without_repeats(many, monkeypatch):
    monkeypatch.setattr(ops, "POINTS_PER_TASK", 100)
    found = ops.distinct_points(many.unionByName(many))
    assert found.count() == 2000 and largest_task(found) <= 300


def test_records_without_repeats(spark, monkeypatch):
    monkeypatch.setattr(shape, "RECORDS_PER_TASK", 100)
    samples = spark.createDataFrame([(T0 + dt.timedelta(seconds=i), "n", "a", 1.0, 2.0) for i in range(2000)],
                                    "time timestamp, node_name string, node_ip string, page_in double, page_out double")
    found = shape.shape(samples, "page")
    assert found.count() == 2000 and largest_task(found) <= 300


def test_first_copies_of_messages(spark, monkeypatch):
    monkeypatch.setattr(envelopes, "MESSAGES_PER_TASK", 100)
    copies = [(i, T0 + dt.timedelta(seconds=late), str(late)) for i in range(2000) for late in (1, 0)]
    first = envelopes.first_copies(spark.createDataFrame(copies, "msg_id long, arrived timestamp, body string"))
    assert first.where("body = '0'").count() == first.count() == 2000 and largest_task(first) <= 300


def test_lost_points(many, monkeypatch):
    monkeypatch.setattr(ops, "POINTS_PER_TASK", 100)
    lost = ops.missing_points(many, many.where("value < 10").unionByName(many.where("value < 10")))
    assert lost.count() == 1990 and largest_task(lost) <= 300


def test_dashboard_sums_counters_once(spark, sf001, monkeypatch, tmp_path):
    kept = []

    def ranged(rows):
        kept.append("InMemoryTableScan" in rows._jdf.queryExecution().executedPlan().toString())
        return ops.unique_host_points(rows)

    monkeypatch.setattr(dashboard, "unique_host_points", ranged)
    dashboard.store_samples(spark, sf001, str(tmp_path / "points"))
    assert kept == [True]


def test_a_batch_of_rollups_is_dealt_out_once(spark, many, tmp_path, monkeypatch):
    monkeypatch.setattr(rollups, "POINTS_PER_TASK", 100)
    fresh = rollups.new_points(spark, many, str(tmp_path / "seen"), 0)
    parts = rollups.sum_parts(fresh, "date")
    assert parts._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert fresh.count() == 2000 and largest_task(fresh) <= 300


def test_rollups_know_points_by_whole_digests_too(spark, many, tmp_path):
    seen = str(tmp_path / "seen")
    whole = rollups.identified(many.where("value < 1500")).select("date", F.concat("point", "point").alias("point"))
    rollups.write_dated(whole, seen, 0)
    assert rollups.new_points(spark, many, seen, 1).count() == 500
