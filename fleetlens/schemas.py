"""Schemas of the tables the engine reads and writes."""

from pyspark.sql import types as T

TAGS = T.MapType(T.StringType(), T.StringType())
FIELDS = T.MapType(T.StringType(), T.DoubleType())

# A record: one entity at one instant, with string tags and numeric fields.
RECORDS = T.StructType([
    T.StructField("measurement", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("tag", TAGS),
    T.StructField("field", FIELDS),
])

# A point: one field of a record.  node_name, node_ip and instance are columns because
# queries filter on them; the other tags stay in the map.
POINTS = T.StructType([
    T.StructField("measurement", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("node_name", T.StringType()),
    T.StructField("node_ip", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("tags", TAGS),
    T.StructField("value", T.DoubleType()),
])
POINT_COLUMNS = [f.name for f in POINTS.fields]

COUNTER_LINES = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("node_name", T.StringType()),
    T.StructField("node_ip", T.StringType()),
    T.StructField("line", T.StringType()),
])

ENVELOPES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Node attributes kept by the inventory, in the order of the nodes table.
NODE_ATTRIBUTES = ["host_name", "platform", "os", "os_version", "os_release",
                   "max_cpus", "ncpus", "bitwidth"]
NODES = T.StructType(
    [T.StructField("node_name", T.StringType()), T.StructField("node_ip", T.StringType())]
    + [T.StructField(a, T.StringType()) for a in NODE_ATTRIBUTES]
    + [T.StructField("time", T.TimestampType())]
)
NODE_COLUMNS = [f.name for f in NODES.fields]

APPLICATIONS = T.StructType([T.StructField("name", T.StringType())])
MAPPING = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("node_ip", T.StringType()),
])

PROJECTS = T.StructType([T.StructField("project", T.StringType())])
SERVICES = T.StructType([T.StructField("project", T.StringType()),
                         T.StructField("service", T.StringType())])
MODULES = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("module", T.StringType()),
    T.StructField("instances", T.ArrayType(T.StringType())),
])

VIEW_CHANGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("changed", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("module", T.StringType()),
    T.StructField("instances", T.ArrayType(T.StringType())),
])

REJECTS = T.StructType([T.StructField("seq", T.LongType()), T.StructField("reason", T.StringType())])

# Routes: for each sink, which measurements it takes.
ROUTES = T.StructType([
    T.StructField("sink", T.StringType()),
    T.StructField("measurement", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
])
