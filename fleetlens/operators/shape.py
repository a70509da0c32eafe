"""Host inputs: landed sample tables shaped into records, with the include lists.

Each host input is one spec row: the sample table, its tag columns and its measure
columns.  ``shape`` turns a sample table into records ``(measurement, time, tag,
field)``; tags carry node_name and node_ip first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.names import is_regex
from fleetlens.session import tasks_for

# Records among which one task looks for repeats.
RECORDS_PER_TASK = 250_000


@dataclass(frozen=True)
class HostInput:
    table: str
    tags: tuple[str, ...]
    fields: tuple[str, ...]
    constant_fields: tuple[tuple[str, float], ...] = ()


# The host inputs: sample table, tag columns and measure columns of each measurement.
HOST_INPUTS: dict[str, HostInput] = {
    "node": HostInput(
        "node_samples",
        ("os", "os_release", "os_version", "platform", "host_name", "ncpus", "max_cpus", "bitwidth"),
        (),
        (("heartbeat", 1.0),),
    ),
    "cpu": HostInput(
        "cpu_samples", (),
        ("user", "kernel", "idle", "iowait", "swap", "nice", "loadmin1", "loadmin5", "loadmin15"),
    ),
    "memory": HostInput(
        "memory_samples", (),
        ("total", "free", "used", "cache", "swap_total", "swap_free", "swap_used"),
    ),
    "filesystem": HostInput(
        "filesystem_samples", ("device_name", "fs_type", "mount_point"),
        ("size", "used", "free", "available", "inodes_size", "inodes_used", "inodes_free",
         "inodes_available"),
    ),
    "net": HostInput(
        "net_samples", ("instance",),
        ("tx", "rx", "ipackets", "opackets", "ierrors", "oerrors", "collisions"),
    ),
    "page": HostInput("page_samples", (), ("page_in", "page_out")),
    "process": HostInput("process_samples", (), ("total", "running", "sleeping", "stopped", "zombie")),
    "interfaces": HostInput("interface_samples", ("interface", "factor", "duplex", "state"), ("speed",)),
}

IDENTITY_TAGS = ("node_name", "node_ip")

# The shipped device include list of the filesystem input.
SHIPPED_DEVICE_INCLUDE = "/dev/sda.*;/dev/mapper/centos-root.*"


def _require_columns(samples: DataFrame, names: list[str], measurement: str) -> None:
    # A missing column named like a SQL function (cpu's "user") would otherwise
    # resolve to that function instead of failing.
    missing = [n for n in names if n not in samples.columns]
    if missing:
        raise ValueError(f"{measurement} samples lack columns {missing}")


def string_map(names: list[str] | tuple[str, ...]) -> Column:
    """Map of column name to string value, leaving out NULL values."""
    if not names:
        return F.create_map().cast(schemas.TAGS)
    pairs = []
    for n in names:
        pairs += [F.lit(n), F.col(n).cast("string")]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def double_map(names: list[str] | tuple[str, ...],
               constants: tuple[tuple[str, float], ...] = ()) -> Column:
    """Map of column name to double value, leaving out NULL values."""
    pairs = []
    for n in names:
        pairs += [F.lit(n), F.col(n).cast("double")]
    for n, v in constants:
        pairs += [F.lit(n), F.lit(float(v))]
    if not pairs:
        return F.create_map().cast(schemas.FIELDS)
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def sample_columns(measurement: str) -> list[str]:
    spec = HOST_INPUTS[measurement]
    return ["time", *IDENTITY_TAGS, *spec.tags, *spec.fields]


def _entries(names, cast: str, constants: tuple[tuple[str, float], ...] = ()) -> Column:
    """(key, value) entries of the named columns, NULL values left out."""
    items = [F.struct(F.lit(n).alias("key"), F.col(n).cast(cast).alias("value")) for n in names]
    items += [F.struct(F.lit(n).alias("key"), F.lit(float(v)).cast(cast).alias("value")) for n, v in constants]
    if not items:
        return F.array().cast(f"array<struct<key:string,value:{cast}>>")
    return F.filter(F.array(*items), lambda e: e["value"].isNotNull())


def shape_rows(samples: DataFrame, measurement: str) -> DataFrame:
    """Records of one host input before de-duplication, tags and fields as entry arrays.

    Entry arrays can be compared and hashed, unlike maps, so records of several
    inputs can be merged and de-duplicated in one shuffle (see unique_records).
    Distinct sample rows give distinct records: every column is the time, a tag or
    a field, and NULL tags and fields are left out alike.
    """
    spec = HOST_INPUTS[measurement]
    cols = sample_columns(measurement)
    _require_columns(samples, cols, measurement)
    return samples.select(
        F.lit(measurement).alias("measurement"),
        F.col("time").cast("timestamp").alias("time"),
        _entries((*IDENTITY_TAGS, *spec.tags), "string").alias("_tag"),
        _entries(spec.fields, "double", spec.constant_fields).alias("_field"),
    )


def unique_records(rows: DataFrame) -> DataFrame:
    """Records from ``shape_rows`` (one input or a merge), each exact repeat once."""
    dealt = rows.repartition(tasks_for(rows, RECORDS_PER_TASK), "time", "_tag")
    return dealt.dropDuplicates().select(
        "measurement", "time",
        F.map_from_entries("_tag").alias("tag"),
        F.map_from_entries("_field").alias("field"),
    )


def shape(samples: DataFrame, measurement: str, distinct: bool = True) -> DataFrame:
    """Records of one host input.

    ``distinct`` makes exactly repeated sample rows give one record.
    """
    rows = shape_rows(samples, measurement)
    if distinct:
        return unique_records(rows)
    return rows.select("measurement", "time", F.map_from_entries("_tag").alias("tag"),
                       F.map_from_entries("_field").alias("field"))


def _split_list(include: str) -> list[str]:
    return include.split(";")


def device_predicate(device: Column, include: str | None, spark=None) -> Column:
    """Mount selection by the device include list.

    No list keeps nothing.  The list is ``;``-separated, unanchored regular
    expressions; a mount is kept when any of them matches part of its device name.
    An empty pattern matches everything; a pattern that does not compile is skipped.
    """
    if include is None:
        return F.lit(False)
    patterns = _split_list(include)
    if spark is not None:
        patterns = [p for p in patterns if is_regex(spark, p)]
    if not patterns:
        return F.lit(False)
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.coalesce(device.rlike(p), F.lit(False))
    return cond


def filter_devices(samples: DataFrame, include: str | None) -> DataFrame:
    """Keep mounts whose ``device_name`` matches the include list (see device_predicate)."""
    spark = samples.sparkSession
    return samples.where(device_predicate(F.col("device_name"), include, spark))


def interface_predicate(card: Column, include: str | None) -> Column:
    """Card selection: no list keeps every card; otherwise the name must be listed exactly."""
    if include is None:
        return F.lit(True)
    return F.coalesce(card.isin(_split_list(include)), F.lit(False))


def filter_interfaces(samples: DataFrame, include: str | None) -> DataFrame:
    """Keep cards named exactly in the ``;``-separated include list (no list keeps all)."""
    return samples.where(interface_predicate(F.col("interface"), include))


def union_inputs(inputs) -> DataFrame:
    """Merge the records of several inputs, keeping duplicates, each labelled by its input.

    ``inputs`` maps an input name to its records (or is a list of such pairs); the
    name becomes the measurement.  No input, or a name given twice, is an error.
    """
    pairs = list(inputs.items()) if isinstance(inputs, dict) else list(inputs)
    if not pairs:
        raise ValueError("no active input")
    names = [n for n, _ in pairs]
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"input names given more than once: {repeated}")
    merged = None
    for name, records in pairs:
        check_records(records, name)
        labelled = records.select(
            F.lit(name).alias("measurement"),
            F.col("time").cast("timestamp").alias("time"),
            F.col("tag").cast(schemas.TAGS).alias("tag"),
            F.col("field").cast(schemas.FIELDS).alias("field"),
        )
        merged = labelled if merged is None else merged.unionByName(labelled)
    return merged


def check_records(records: DataFrame, name: str) -> None:
    """A custom input must give ``time``, ``tag`` and ``field`` columns."""
    missing = [c for c in ("time", "tag", "field") if c not in records.columns]
    if missing:
        raise ValueError(f"input {name!r} lacks record columns {missing}")


def custom_input(spark, name: str, fn, config: dict | None = None) -> DataFrame:
    """Records of a user-supplied input: ``fn(spark, config)`` returns a DataFrame."""
    records = fn(spark, config or {})
    check_records(records, name)
    return records
