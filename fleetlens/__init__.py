"""fleetlens: fleet telemetry on Spark.

Host samples, application counters and published JSON envelopes become a tagged
time-series table (`points`); records are routed to several sinks; points are rolled
up into gap-filled time buckets; an inventory of nodes and the applications running
on them is kept; and a project > service > module catalog is maintained from a
change log.  Every operator is a plain ``DataFrame -> DataFrame`` function built
from Spark's own expressions, so the same code serves batch and streaming.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
