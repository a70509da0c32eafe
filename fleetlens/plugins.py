"""Runs the agent with user-written inputs and outputs beside the built-in ones.

A plugin is a function, or the name of a Spark data source: a built-in one, or one written in Python
with ``pyspark.sql.datasource`` and registered with ``spark.dataSource.register``.  Either gets the
settings configured for it.  An input gives records (``time``, ``tag``, ``field``); the name that it is
configured under becomes their measurement.  Routes decide which outputs take them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.routing import check_routes
from fleetlens.operators.shape import union_inputs
from fleetlens.sinks.files import write_snapshot


@dataclass(frozen=True)
class Input:
    """``use(spark, settings)`` returns records; a name is read as a data source with the settings as options."""

    use: Callable[[SparkSession, dict[str, str]], DataFrame] | str
    settings: Mapping[str, str] = field(default_factory=dict)

    def records(self, spark: SparkSession) -> DataFrame:
        if isinstance(self.use, str):
            return spark.read.format(self.use).options(**self.settings).load()
        return self.use(spark, dict(self.settings))


@dataclass(frozen=True)
class Output:
    """``use(records, settings)`` stores records; a name is appended to as a data source."""

    use: Callable[[DataFrame, dict[str, str]], None] | str
    settings: Mapping[str, str] = field(default_factory=dict)

    def send(self, records: DataFrame) -> None:
        if isinstance(self.use, str):
            records.write.format(self.use).options(**self.settings).mode("append").save()
        else:
            self.use(records, dict(self.settings))


@dataclass(frozen=True)
class Failure:
    """An input or output that stopped with an error."""

    kind: str
    name: str
    error: str


@dataclass
class AgentRun:
    """What each output received, and the plugins that failed."""

    delivered: dict[str, DataFrame]
    failures: list[Failure]


def run_agent(spark: SparkSession, inputs: dict[str, Input], outputs: dict[str, Output],
              routes: dict[str, dict[str, bool] | tuple[str, ...]], folder: str) -> AgentRun:
    """Collect every input once and hand its records to each output whose route takes them.

    Routes are checked first, so a wrong one stops the run before anything is read; an output without
    a route gets nothing.  The records of an input are stored below ``folder`` before they go out, so
    each input runs once and outputs do not wait for one another's reads.  A failing plugin is
    reported and the others go on.
    """
    check_routes(routes, tuple(inputs))
    failures: list[Failure] = []
    collected: dict[str, DataFrame] = {}
    for i, (name, plugin) in enumerate(inputs.items()):
        try:
            collected[name] = write_snapshot(union_inputs({name: plugin.records(spark)}), f"{folder}/input-{i}")
        except Exception as error:
            failures.append(Failure("input", name, str(error)))
    delivered: dict[str, DataFrame] = {}
    for name, plugin in outputs.items():
        route = routes.get(name, ())
        taken = [collected[m] for m in route if m in collected and (not isinstance(route, dict) or route[m])]
        if not taken:
            continue
        records = taken[0]
        for more in taken[1:]:
            records = records.unionByName(more)
        try:
            plugin.send(records)
            delivered[name] = records
        except Exception as error:
            failures.append(Failure("output", name, str(error)))
    return AgentRun(delivered, failures)
