"""Routing records to sinks, as the agent's dispatcher does.

A route table lists, for each sink, the measurements it takes.  Routes are checked
before anything runs: naming an input that is not active, or giving a sink a list
where nothing is enabled, is an error.  A sink with no routes gets no records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas

SINKS = ("console", "messages", "documents", "points")

# The documented example configuration, every sink active: the measurements each takes.
EXAMPLE_ROUTES: dict[str, tuple[str, ...]] = {
    "console": ("filesystem",),
    "messages": ("node", "application"),
    "documents": ("node",),
    "points": ("node", "cpu", "memory", "filesystem", "net", "page", "process", "interfaces",
               "application"),
}

# The nine inputs of the shipped configuration.
ACTIVE_INPUTS = ("node", "cpu", "memory", "filesystem", "net", "page", "process", "interfaces",
                 "application")


class RouteError(ValueError):
    """A route names an inactive input, or a sink's listed inputs are all disabled."""


def route_table(spark: SparkSession, routes: dict[str, dict[str, bool] | tuple[str, ...]]) -> DataFrame:
    """Routes as a small ``(sink, measurement, enabled)`` table.

    Its size is the configuration's, a handful of rows, so it is broadcast.
    """
    rows = []
    for sink, inputs in routes.items():
        if isinstance(inputs, dict):
            rows += [(sink, m, bool(on)) for m, on in inputs.items()]
        else:
            rows += [(sink, m, True) for m in inputs]
    return spark.createDataFrame(rows, schemas.ROUTES)


def check_routes(routes: dict[str, dict[str, bool] | tuple[str, ...]],
                 active_inputs: tuple[str, ...] | list[str]) -> None:
    """Raise RouteError for a route to an inactive input or a sink with nothing enabled."""
    active = set(active_inputs)
    for sink, inputs in routes.items():
        listed = inputs if isinstance(inputs, dict) else {m: True for m in inputs}
        for m in listed:
            if m not in active:
                raise RouteError(f"sink {sink!r} routes input {m!r}, which is not active")
        if listed and not any(listed.values()):
            raise RouteError(f"sink {sink!r} lists inputs but enables none")


def route_records(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Each record once per sink whose enabled route lists its measurement (exact match)."""
    enabled = routes.where(F.col("enabled")).select("sink", "measurement").distinct()
    return records.join(F.broadcast(enabled), "measurement", "inner")
