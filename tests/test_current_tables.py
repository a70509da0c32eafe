"""Rollups and the catalog kept current by streams: batches in any order, repeats, replayed batches and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

from fleetlens import schemas
from fleetlens.operators.replay import replay_catalog
from fleetlens.operators.rollups import bucket_parts, part_values
from fleetlens.streaming import current_catalog, current_rejects, current_rollups, run_catalog_stream, run_rollup_stream
from fleetlens.streaming.snapshots import SnapshotTable
from tests.conftest import rows_of

T0 = dt.datetime(2024, 1, 1, 23, 59, tzinfo=dt.timezone.utc)


def land(spark, rows, schema, folder):
    """One more file in the landing folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def forget_last_commit(checkpoint):
    """As after a crash between a batch's output and its commit."""
    last = max(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda f: int(os.path.basename(f)))
    os.remove(last)
    for crc in glob.glob(f"{checkpoint}/commits/.{os.path.basename(last)}.crc"):
        os.remove(crc)


def test_rollup_stream_equals_one_batch_of_distinct_points(spark, tmp_path):
    draw = random.Random(3)

    def one():
        kind = draw.choice(["cpu", "net", "process", "interfaces", "filesystem", "application", "node"])
        return (kind, T0 + dt.timedelta(seconds=draw.randrange(180)), draw.choice(["n", None]), draw.choice(["a", ""]), "f",
                draw.choice([None, {}, {"interface": "eth0", "mount_point": "/"}]), draw.choice([None, 0.0, 1.0, 2.5]))

    points = [one() for _ in range(300)]
    source, root, checkpoint = f"{tmp_path}/points", f"{tmp_path}/rollups", f"{tmp_path}/checkpoint"
    for i in range(3):
        # Each batch repeats points of those before it.
        land(spark, points[i * 100:(i + 1) * 100] + draw.sample(points[:(i + 1) * 100], 40), schemas.POINTS, source)
        run_rollup_stream(spark, source, root, checkpoint)
        if i == 1:
            forget_last_commit(checkpoint)
            run_rollup_stream(spark, source, root, checkpoint)
    distinct = list({str(p): p for p in points}.values())
    want = part_values(bucket_parts(spark.createDataFrame(distinct, schemas.POINTS), dt.timedelta(minutes=1)))
    assert sorted(rows_of(current_rollups(spark, root)), key=str) == sorted(rows_of(want), key=str)
    one_day = rows_of(current_rollups(spark, root, [dt.date(2024, 1, 2)]))
    assert one_day and all(r[6].date() == dt.date(2024, 1, 2) for r in one_day)


def test_rollups_before_any_point_are_empty(spark, tmp_path):
    assert rows_of(current_rollups(spark, f"{tmp_path}/none")) == []


def _changes():
    """A made-up log in which names recur, parents come and go, and some deletes name everything."""
    draw = random.Random(8)
    rows = []
    for seq in range(120):
        level = draw.choice(["project", "service", "module", "module"])
        op = draw.choice(["upsert"] * 5 + ["update", "delete"] + (["add_instances", "remove_instances"] * 2 if level == "module" else []))
        names = [draw.choice(["p1", "p2", "p3", "all"] if op == "delete" and draw.random() < 0.3 else ["p1", "p2", "p3"]),
                 draw.choice(["s1", "s2", "all" if op == "delete" else ""]), draw.choice(["m1", "m2"])]
        depth = ["project", "service", "module"].index(level) + 1
        names = names[:depth] + [None] * (3 - depth)
        rows.append((seq, T0, op, level, *names, draw.choice([None, [], ["x"], ["y", "x", "x"]]) if level == "module" else None))
    return rows


def test_catalog_stream_equals_the_ordered_replay_whatever_the_order_of_arrival(spark, tmp_path):
    rows = _changes()
    arrived = random.Random(1).sample(rows, len(rows))
    source, root, checkpoint = f"{tmp_path}/changes", f"{tmp_path}/catalog", f"{tmp_path}/checkpoint"
    seen = []
    for i, size in enumerate((70, 3, 46, 1)):
        seen += arrived[len(seen):len(seen) + size]
        land(spark, seen[-size:], schemas.VIEW_CHANGES, source)
        run_catalog_stream(spark, source, root, checkpoint)
        if i == 1:
            forget_last_commit(checkpoint)
            run_catalog_stream(spark, source, root, checkpoint)
        want = replay_catalog(spark.createDataFrame(seen, schemas.VIEW_CHANGES))
        assert sorted(rows_of(current_catalog(spark, root)), key=str) == sorted(rows_of(want.catalog), key=str)
        assert sorted(rows_of(current_rejects(spark, root))) == sorted(rows_of(want.rejects))


def test_snapshots_of_a_run_are_bounded_and_those_of_others_stay(spark, tmp_path):
    rows = spark.createDataFrame([("p",)], schemas.PROJECTS)
    SnapshotTable(spark, str(tmp_path), schemas.PROJECTS).publish(rows, 0)
    table = SnapshotTable(spark, str(tmp_path), schemas.PROJECTS)
    for batch in range(0, 7):
        table.publish(rows, batch)
    assert sorted(p.name for p in tmp_path.iterdir()) == ["batch=0", "batch=4", "batch=5", "batch=6"]
    assert rows_of(table.before(6)) == rows_of(table.latest()) == [("p",)]
