"""Counter parsing, envelope reading, host shaping and include lists on small built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators.counters import parse_counters, sum_counters
from fleetlens.operators.points import host_points, records_to_points
from fleetlens.operators.shape import SHIPPED_DEVICE_INCLUDE, filter_devices, filter_interfaces, shape
from fleetlens.sources.envelopes import read_envelopes

T0 = dt.datetime(2024, 1, 1, 0, 0, 1, tzinfo=dt.timezone.utc)


def lines_df(spark, lines, node="10.0.0.1", name="n1", times=None):
    times = times or [T0] * len(lines)
    return spark.createDataFrame([(t, name, node, line) for t, line in zip(times, lines)],
                                 schemas.COUNTER_LINES)


def sums_of(df):
    return {r.counter: int(r.value) for r in df.collect()}


def test_signs_and_leading_zeros_add_up(spark):
    df = lines_df(spark, ["a|1", "a|+2", "a|-3", "a|007"])
    assert sums_of(sum_counters(parse_counters(df))) == {"a": 7}


def test_malformed_lines_are_dropped(spark):
    bad = ["a", "a|", "a|1|2", "a|1.5", "a| 4", "a|5\n", "a|9223372036854775808", "a|５", " |x"]
    assert parse_counters(lines_df(spark, bad)).count() == 0


def test_zero_sum_is_kept_and_empty_key_parsed(spark):
    df = lines_df(spark, ["a|1", "a|-1", "|7"])
    assert sums_of(sum_counters(parse_counters(df))) == {"a": 0, "": 7}


def test_line_length_limit_in_bytes(spark):
    ok = "k" * (4096 - 2) + "|1"
    too_long = "é" * 2048 + "|1"
    assert parse_counters(lines_df(spark, [ok, too_long])).count() == 1


def test_ticks_align_to_epoch_and_keep_greatest_name(spark):
    times = [dt.datetime(2024, 1, 1, 0, 0, s, tzinfo=dt.timezone.utc) for s in (1, 9, 10)]
    df = spark.createDataFrame([(times[0], None, "ip", "a|1"), (times[1], "z", "ip", "a|1"),
                                (times[2], "b", "ip", "a|5")], schemas.COUNTER_LINES)
    got = sorted((r.time.second, r.node_name, int(r.value)) for r in sum_counters(parse_counters(df)).collect())
    assert got == [(0, "z", 2), (10, "b", 5)]


def envelopes_df(spark, bodies, topic="fleet_metrics"):
    rows = [(i, topic, T0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.ENVELOPES)


# Made-up envelope bodies for the test, in the agents' indented and compact forms.
INDENTED = '{\n\t"name": "net",\n\t"version": 1,\n\t"data": [\n\t\t{\n\t\t\t"time": "2024-01-01 00:00:10",' \
           '\n\t\t\t"tag": {"node_ip": "10.0.0.1", "instance": "eth0", "factor": 1000},' \
           '\n\t\t\t"field": {"rx": 5, "tx": "n/a", "ierrors": null}\n\t\t}\n\t]\n}'
COMPACT = '{"name":"cpu","version":1,"data":[{"time":"2024-01-10T20:23:36+08:00","tag":{"node_ip":"10.0.0.2"},' \
          '"field":{"idle":1.5}},{"tag":{}},7]}'


def test_envelopes_parse_both_forms_and_quarantine(spark):
    bodies = [INDENTED, COMPACT, '{"name":"x","data":[', "", "null", '{"name":5,"data":[]}',
              '{"name":"app","data":[]}']
    read = read_envelopes(envelopes_df(spark, bodies))
    recs = {(r.msg_id, r.item): r for r in read.records.collect()}
    assert set(recs) == {(0, 0), (1, 0)}
    net = recs[(0, 0)]
    assert net.tag == {"node_ip": "10.0.0.1", "instance": "eth0", "factor": "1000"}
    assert net.field == {"rx": 5.0}
    assert recs[(1, 0)].time == dt.datetime(2024, 1, 10, 12, 23, 36)
    reasons = sorted((r.msg_id, r.item, r.reason) for r in read.quarantine.collect())
    assert reasons == [(1, 1, "bad_time"), (1, 2, "not_object"), (2, None, "unreadable_json"),
                       (3, None, "unreadable_json"), (4, None, "no_string_name"),
                       (5, None, "no_string_name")]


def test_redelivery_counts_once_and_other_topics_ignored(spark):
    rows = [(1, "fleet_metrics", T0, COMPACT), (1, "fleet_metrics", T0 + dt.timedelta(minutes=3), COMPACT),
            (2, "fleet_metrics_canary", T0, COMPACT)]
    read = read_envelopes(spark.createDataFrame(rows, schemas.ENVELOPES))
    assert read.records.count() == 1


def test_net_card_moves_to_interface_tag(spark):
    read = read_envelopes(envelopes_df(spark, [INDENTED]))
    pts = records_to_points(read.records).collect()
    assert [(p.instance, p.tags, p.value) for p in pts] == [("rx", {"factor": "1000", "interface": "eth0"}, 5.0)]


def fs_df(spark, devices):
    rows = [(T0, "n", "ip", d, "xfs", "/", 1.0, None, None, None, None, None, None, None) for d in devices]
    cols = ["time", "node_name", "node_ip", "device_name", "fs_type", "mount_point", "size", "used", "free",
            "available", "inodes_size", "inodes_used", "inodes_free", "inodes_available"]
    return spark.createDataFrame(rows, "time timestamp, node_name string, node_ip string, device_name string, "
                                       "fs_type string, mount_point string, " +
                                 ", ".join(f"{c} double" for c in cols[6:]))


def test_device_include_lists(spark):
    df = fs_df(spark, ["/dev/sda1", "/dev/sda1 ", "/dev/mapper/centos-root", "tmpfs", "/dev/sdb"])
    kept = lambda inc: sorted(r.device_name for r in filter_devices(df, inc).collect())
    assert kept(None) == []
    assert len(kept("")) == 5
    assert kept("(;sda") == ["/dev/sda1", "/dev/sda1 "]
    assert kept(SHIPPED_DEVICE_INCLUDE) == ["/dev/mapper/centos-root", "/dev/sda1", "/dev/sda1 "]


def test_interface_include_lists(spark):
    df = spark.createDataFrame([(T0, "n", "ip", c, "1", "full", "up", 1.0) for c in ["eth0", "lo"]],
                               "time timestamp, node_name string, node_ip string, interface string, "
                               "factor string, duplex string, state string, speed double")
    kept = lambda inc: sorted(r.interface for r in filter_interfaces(df, inc).collect())
    assert kept(None) == ["eth0", "lo"]
    assert kept("") == []
    assert kept("eth") == []
    assert kept("eth0;lo") == ["eth0", "lo"]


def test_shape_drops_null_measures_and_repeats(spark):
    rows = [(T0, None, "ip", 1.0, None), (T0, None, "ip", 1.0, None), (T0, "n", "ip", None, None)]
    df = spark.createDataFrame(rows, "time timestamp, node_name string, node_ip string, page_in double, "
                                     "page_out double")
    recs = sorted((sorted(r.tag.items()), sorted(r.field.items())) for r in shape(df, "page").collect())
    assert recs == [([("node_ip", "ip")], [("page_in", 1.0)]), ([("node_ip", "ip"), ("node_name", "n")], [])]
    pts = host_points(df, "page").collect()
    assert [(p.instance, p.value, p.tags) for p in pts] == [("page_in", 1.0, {})]


def test_shape_requires_sample_columns(spark):
    df = spark.createDataFrame([(T0, "n", "ip")], "time timestamp, node_name string, node_ip string")
    try:
        shape(df, "cpu")
    except ValueError as err:
        assert "user" in str(err)
    else:
        raise AssertionError("missing cpu columns were not reported")


def test_host_points_equal_shape_then_unpivot(spark, sf001):
    from fleetlens.operators.points import distinct_points
    from fleetlens.sources.tables import read_table

    samples = read_table(spark, sf001, "net_samples")
    direct = host_points(samples, "net")
    via_records = distinct_points(records_to_points(shape(samples, "net")))
    key = F.array_sort(F.map_entries("tags"))
    a = direct.withColumn("tags", key)
    b = via_records.withColumn("tags", key)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def test_union_inputs_labels_and_rejects_repeats(spark):
    from fleetlens.operators.shape import union_inputs

    recs = spark.createDataFrame([(T0, {"node_ip": "ip"}, {"x": 1.0})],
                                 "time timestamp, tag map<string,string>, field map<string,double>")
    merged = union_inputs([("gpu", recs), ("custom", recs)])
    assert sorted(r.measurement for r in merged.collect()) == ["custom", "gpu"]
    for bad in ([], [("a", recs), ("a", recs)]):
        try:
            union_inputs(bad)
        except ValueError:
            continue
        raise AssertionError(bad)


def test_custom_output_gets_each_batch(spark, tmp_path):
    from fleetlens.sinks.files import custom_output

    seen = []
    recs = spark.createDataFrame([(T0, 1.0)], "time timestamp, v double")
    custom_output(recs, lambda df, batch_id, config: seen.append((batch_id, df.count(), config["k"])), {"k": 1})
    assert seen == [(0, 1, 1)]
    recs.write.parquet(str(tmp_path / "src"))
    stream = spark.readStream.schema(recs.schema).parquet(str(tmp_path / "src"))
    out = str(tmp_path / "out")
    query = custom_output(stream, lambda df, batch_id, config: df.write.mode("overwrite").parquet(
        f"{out}/batch={batch_id}"), {}, checkpoint=str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert spark.read.parquet(out).count() == 1


def test_sample_envelopes_are_whole_and_bounded(spark, sf001):
    import json

    from fleetlens.operators.envelopes import sample_envelopes, to_envelopes
    from fleetlens.plans.ingest import host_records

    records = host_records(spark, sf001, "filesystem")
    sampled = sample_envelopes(records, "fleet_metrics", 3).collect()
    assert 1 <= len(sampled) <= 3
    full = {(r.measurement, r.node_ip, r.time): r.value for r in to_envelopes(records, "fleet_metrics").collect()}
    for r in sampled:
        assert json.loads(r.value) == json.loads(full[(r.measurement, r.node_ip, r.time)])


def test_published_envelopes_read_back_as_the_same_records(spark, sf001):
    from fleetlens.operators.envelopes import to_envelopes
    from fleetlens.operators.shape import union_inputs
    from fleetlens.plans.ingest import host_records

    records = union_inputs({m: host_records(spark, sf001, m) for m in ("filesystem", "net", "node")})
    messages = to_envelopes(records, "fleet_metrics")
    as_landed = messages.select(F.monotonically_increasing_id().alias("msg_id"), "topic",
                                F.col("time").alias("arrived"), F.col("value").alias("body"))
    read = read_envelopes(as_landed)
    assert read.quarantine.count() == 0

    def comparable(df):
        return df.select("measurement", F.date_trunc("second", "time").alias("time"),
                         F.array_sort(F.map_entries("tag")).alias("tag"),
                         F.array_sort(F.map_entries("field")).alias("field"))

    got, want = comparable(read.records), comparable(records)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_tag_numbers_keep_their_text_and_a_message_is_parsed_once(spark):
    # Made-up messages; numbers outside tags stay numbers, and text that looks like a tag object stays as it is.
    body = ('{"name": "m", "data": [{"time": "2024-01-01 00:00:00", "tag": {"a": 1.50, "b": "x, \\"tag\\": {\\"q\\": 2.50}", "c": 1e3, '
            '"d" : -7 ,"e": true, "f": 0.10}, "field": {"v": 2.50, "w": "3.0"}}]}')
    messages = spark.createDataFrame([(1, "fleet_metrics", T0, body), (2, "fleet_metrics", T0, '{"name": "m", "data": [], "tag": {"a": 01.5}}')],
                                     schemas.ENVELOPES)
    read = read_envelopes(messages)
    row = read.records.first()
    assert row["tag"] == {"a": "1.50", "b": 'x, "tag": {"q": 2.50}', "c": "1e3", "d": "-7", "e": "true", "f": "0.10"}
    assert row["field"] == {"v": 2.5}
    assert [tuple(r) for r in read.quarantine.collect()] == [(2, None, "unreadable_json")]
    assert read.rows._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
