"""Properties: the instance-list fold equals applying changes one by one; buckets add up."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators.catalog import apply_instance_changes
from fleetlens.operators.rollups import application_rollup, filter_lookback
from fleetlens.plans.common import REPORT_TIME, points

ELEMENT = st.sampled_from(["a", "b", "c", "d"])
OPS = st.lists(st.tuples(st.sampled_from(["add_instances", "remove_instances"]),
                         st.lists(ELEMENT, min_size=1, max_size=4)), max_size=6)


def fold(base, ops):
    current = list(base)
    for op, elements in ops:
        if op == "add_instances":
            for x in elements:
                if x not in current:
                    current.append(x)
        else:
            current = [x for x in current if x not in elements]
    return current


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.lists(ELEMENT, max_size=5), OPS), min_size=1, max_size=3))
def test_instance_fold_equals_one_by_one(spark, modules):
    base_rows, change_rows, want = [], [], {}
    for i, (base, ops) in enumerate(modules):
        key = ("p", "s", f"m{i}")
        base_rows.append((*key, base))
        change_rows += [(*key, 10 * j + 1, op, elements) for j, (op, elements) in enumerate(ops)]
        want[key] = fold(base, ops)
    mods = spark.createDataFrame(base_rows, schemas.MODULES)
    changes = spark.createDataFrame(change_rows, "project string, service string, module string, seq long, "
                                                 "op string, instances array<string>")
    got = {(r.project, r.service, r.module): list(r.instances)
           for r in apply_instance_changes(mods, changes).collect()}
    assert got == want


def test_bucket_sums_add_up_to_the_window_total(spark, sf001):
    app = points(spark, sf001, "application")
    rolled = application_rollup(app, "all", "all", "30d", REPORT_TIME, fill=False)
    total_buckets = rolled.agg(F.sum("value")).first()[0]
    window = filter_lookback(app, "30d", REPORT_TIME).where(F.col("value").isNotNull())
    unique = window.withColumn("tags", F.array_sort(F.map_entries("tags"))).dropDuplicates()
    assert abs(total_buckets - unique.agg(F.sum("value")).first()[0]) < 1e-6


def test_filled_rollup_has_every_bucket_once(spark, sf001):
    rolled = application_rollup(points(spark, sf001, "application"), "all", "all", "7d", REPORT_TIME)
    per_series = rolled.groupBy("instance").agg(F.count(F.lit(1)).alias("n"),
                                                F.countDistinct("bucket").alias("d"))
    assert per_series.where((F.col("n") != 2017) | (F.col("d") != 2017)).count() == 0
    first = dt.datetime(2024, 1, 24, tzinfo=dt.timezone.utc)
    assert rolled.where(F.col("bucket") < F.lit(first)).count() == 0


def valid_counter_line(line: str):
    """The line rule in plain Python: (key, value) or None."""
    if line.count("|") != 1 or len(line.encode("utf-8")) > 4096:
        return None
    key, text = line.split("|")
    body = text[1:] if text[:1] in ("+", "-") else text
    if not body or any(c not in "0123456789" for c in body):
        return None
    value = int(text)
    if not -(2 ** 63) <= value < 2 ** 63:
        return None
    return key, value


# Made-up counter lines for the test, mixing valid and malformed forms.
LINE = st.one_of(
    st.text(alphabet="ab.|+-0123456789 \n５", max_size=12),
    st.builds(lambda k, v: f"{k}|{v}", st.text(alphabet="aB. é", max_size=5),
              st.integers(min_value=-(2 ** 64), max_value=2 ** 64)),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=30))
def test_counter_lines_follow_the_rule(spark, lines):
    from fleetlens.operators.counters import parse_counters

    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(t, "n", "ip", line) for line in lines], schemas.COUNTER_LINES)
    got = sorted((r.counter, r.increment) for r in parse_counters(df).collect())
    want = sorted(v for v in (valid_counter_line(line) for line in lines) if v is not None)
    assert got == want


TAG_VALUE = st.one_of(st.text(alphabet="ab é0", max_size=4), st.integers(-5, 10 ** 6), st.none(), st.booleans())
FIELD_VALUE = st.one_of(st.integers(-10 ** 12, 10 ** 12), st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: round(x, 3)),
                        st.text(max_size=3), st.none(), st.booleans())
ELEMENT_DICT = st.fixed_dictionaries({
    "time": st.sampled_from(["2024-01-02 03:04:05", "2024-01-02T03:04:05+02:00", "bad", None]),
    "tag": st.dictionaries(st.sampled_from(["node_ip", "k", "ü"]), TAG_VALUE, max_size=3),
    "field": st.dictionaries(st.sampled_from(["a", "b", "ç"]), FIELD_VALUE, max_size=3),
})


def expected_records(msg_id, body):
    """What the reader should give for one made-up message, by Python's json module."""
    import json

    out = []
    for item, e in enumerate(body["data"]):
        t = e.get("time")
        if t == "2024-01-02 03:04:05":
            when = dt.datetime(2024, 1, 2, 3, 4, 5)
        elif t == "2024-01-02T03:04:05+02:00":
            when = dt.datetime(2024, 1, 2, 1, 4, 5)
        else:
            continue
        tags = {k: (v if isinstance(v, str) else json.dumps(v)) for k, v in e["tag"].items() if v is not None}
        fields = {k: float(v) for k, v in e["field"].items()
                  if isinstance(v, (int, float)) and not isinstance(v, bool)}
        out.append((msg_id, item, body["name"], when, tuple(sorted(tags.items())), tuple(sorted(fields.items()))))
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.lists(ELEMENT_DICT, max_size=3), st.booleans()), min_size=1, max_size=5))
def test_envelope_reader_matches_python_json(spark, messages):
    import json

    from fleetlens.sources.envelopes import read_envelopes

    rows, want = [], []
    for msg_id, (elements, indented) in enumerate(messages):
        body = {"name": "m", "version": 1, "data": [{k: v for k, v in e.items() if v is not None or k != "time"}
                                                     for e in elements]}
        text = json.dumps(body, indent="\t" if indented else None)
        rows.append((msg_id, "fleet_metrics", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), text))
        want += expected_records(msg_id, body)
    read = read_envelopes(spark.createDataFrame(rows, schemas.ENVELOPES))
    got = [(r.msg_id, r.item, r.measurement, r.time, tuple(sorted(r.tag.items())), tuple(sorted(r.field.items())))
           for r in read.records.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
