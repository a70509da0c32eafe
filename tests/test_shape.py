"""Tags and fields of the records that each host input gives."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.operators.shape import shape

INPUTS = {
    "node": ("os os_release os_version platform host_name ncpus max_cpus bitwidth", ""),
    "cpu": ("", "user kernel idle iowait swap nice loadmin1 loadmin5 loadmin15"),
    "memory": ("", "total free used cache swap_total swap_free swap_used"),
    "filesystem": ("device_name fs_type mount_point",
                   "size used free available inodes_size inodes_used inodes_free inodes_available"),
    "net": ("instance", "tx rx ipackets opackets ierrors oerrors collisions"),
    "process": ("", "total running sleeping stopped zombie"),
    "interfaces": ("interface factor duplex state", "speed"),
}


@pytest.mark.parametrize("measurement", sorted(INPUTS))
def test_record_holds_every_tag_and_field_that_is_not_null(spark, measurement):
    tags, fields = (names.split() for names in INPUTS[measurement])
    time = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    columns = ["time timestamp", "node_name string", "node_ip string", *(f"{t} string" for t in tags), *(f"{f} double" for f in fields)]
    full = (time, " N", "ip", *(f"{t} X" for t in tags), *(float(i) for i in range(len(fields))))
    bare = (time, None, "ip", *[None] * (len(tags) + len(fields)))
    records = shape(spark.createDataFrame([full, full, bare], ", ".join(columns)), measurement).collect()
    constant = {"heartbeat": 1.0} if measurement == "node" else {}
    want = [({"node_ip": "ip"}, constant),
            ({"node_name": " N", "node_ip": "ip"} | {t: f"{t} X" for t in tags}, constant | {f: float(i) for i, f in enumerate(fields)})]
    assert sorted(((r.tag, r.field) for r in records), key=lambda r: len(r[0])) == want
    assert {r.measurement for r in records} == {measurement}
