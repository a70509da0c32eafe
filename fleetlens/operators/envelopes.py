"""Records nested back into JSON envelopes, one per node, measurement and tick."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import sample_time


def json_string(text):
    """A string as a JSON string literal (quoted and escaped)."""
    return F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]$", 1)


def to_envelopes(records: DataFrame, topic: str) -> DataFrame:
    """One message per measurement, node_ip and time holding at least one record.

    ``value`` is ``{name, version: 1, data: [{time, tag, field}]}`` as compact JSON;
    time is written ``yyyy-MM-dd HH:mm:ss`` in UTC.  Elements are ordered by their
    JSON text so a message is the same whatever order its records arrive in.  A
    message gathers the records of one node and tick, a group bounded by the
    entities one agent reports per tick.
    """
    elements = records.select(
        "measurement",
        F.col("tag")["node_ip"].alias("node_ip"),
        F.col("time").cast("timestamp").alias("time"),
        F.to_json(F.struct(sample_time("time").alias("time"), F.col("tag").alias("tag"),
                           F.col("field").alias("field"))).alias("_element"),
    )
    grouped = (elements.groupBy("measurement", "node_ip", "time")
               .agg(F.array_sort(F.collect_list("_element")).alias("_elements")))
    return grouped.select(
        F.lit(topic).alias("topic"), "measurement", "node_ip", "time",
        F.concat(F.lit('{"name":'), json_string(F.col("measurement")),
                 F.lit(',"version":1,"data":['),
                 F.array_join("_elements", ","),
                 F.lit("]}")).alias("value"),
    )


def sample_envelopes(records: DataFrame, topic: str, limit: int) -> DataFrame:
    """At most ``limit`` complete envelopes, without nesting every record.

    The keys of ``limit`` records are taken first (a bounded set, so it is
    broadcast), then only the records of those keys are nested, so each sampled
    envelope is whole while the cost stays that of ``limit`` envelopes.
    """
    keyed = records.withColumn("_node_ip", F.col("tag")["node_ip"])
    keys = (keyed.select("measurement", "_node_ip", "time").limit(limit).distinct())
    chosen = keyed.join(F.broadcast(keys), [keyed["measurement"].eqNullSafe(keys["measurement"]),
                                            keyed["_node_ip"].eqNullSafe(keys["_node_ip"]),
                                            keyed["time"].eqNullSafe(keys["time"])], "left_semi")
    return to_envelopes(chosen.drop("_node_ip"), topic).limit(limit)
