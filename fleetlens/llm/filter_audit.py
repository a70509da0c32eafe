"""How filters that drop documents act on each other, in every order they could be applied in.

The states of a run of filters are the sets of filters applied so far.  An edge adds one filter to a state,
and removes the same documents in whatever order the state was reached.  So it is enough to count documents on the
edges: an order's steps are the edges on its path, and a filter's Shapley value adds up its edges, each times
the number of orders that reach its start and leave from its end.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """Every edge as (state, filter, orders through it); a state has a bit for each filter applied."""
    full = (1 << filters) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ 1 << f] for f in range(filters) if state >> f & 1)
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | 1 << f] for f in range(filters) if not state >> f & 1)
    return [(state, f, reaching[state] * leaving[state | 1 << f])
            for state in range(full + 1) for f in range(filters) if not state >> f & 1]


def order_steps(names: str) -> list[tuple[str, int, int, int]]:
    """Every order's steps as (order, step, state before it, filter)."""
    rows = []
    for order in permutations(range(len(names))):
        state = 0
        for step, f in enumerate(order, 1):
            rows.append(("".join(names[i] for i in order), step, state, f))
            state |= 1 << f
    return rows


def count_copies(rows: DataFrame, digest: str, key: str) -> DataFrame:
    """Rows counted by all columns but ``key``, as ``rows``, those with the smallest key of their ``digest`` apart.

    ``later`` is true of rows whose digest a smaller key has too.  Large groups of copies are counted before
    they are brought together.
    """
    others = [c for c in rows.columns if c != key]
    counted = rows.groupBy(key, *others).agg(F.count("*").alias("n"))
    groups = counted.groupBy(*others).agg(F.sum("n").alias("n"), F.min(F.struct(F.col(key).alias("key"), "n")).alias("low"))
    first = groups.groupBy(F.col(digest).alias("_digest")).agg(F.min("low.key").alias("first"))
    held = groups.join(first, F.col(digest) == F.col("_digest"))
    early = F.when(F.col("low.key") == F.col("first"), F.col("low.n")).otherwise(0)
    parts = F.array(F.struct(F.lit(False).alias("later"), early.alias("rows")),
                    F.struct(F.lit(True).alias("later"), (F.col("n") - early).alias("rows")))
    return held.select(*others, F.inline(parts)).where("rows > 0")


def audit_filters(rows: DataFrame, part: str, fails: dict[str, Column], weight: str, lost: dict[str, Column]) -> DataFrame:
    """What each step of each order of the filters does to the documents of each part.

    ``rows`` stand for ``weight`` documents each; ``fails`` says by one-letter names which filters these
    fail (null: passes), ``lost`` which of them to count apart when they are removed.  Returns for every
    value of ``part`` (null: empty), order and step: the documents ``kept`` after it and ``removed`` by it;
    those that fail its filter but went earlier (``redundant``) or fail no other filter (``unique_fails``);
    a count for each name in ``lost``; and ``shapley``, what the filter removes summed over all orders.  The table
    grows with the factorial of the number of filters, so it suits up to about seven.  Without rows it is empty.
    """
    names = "".join(fails)
    mask = sum((F.when(failing, 1 << f).otherwise(0) for f, failing in enumerate(fails.values())), F.lit(0))
    masks = (rows.select(F.coalesce(F.col(part), F.lit("")).alias("part"), mask.alias("mask"), F.col(weight).cast("long").alias("rows"),
                         *[F.when(wanted, F.col(weight)).otherwise(0).cast("long").alias(name) for name, wanted in lost.items()])
             .groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("rows", *lost)]))
    # At most 2 ** filters rows of a part meet the edges.
    edge = F.explode(F.array(*[F.struct(F.lit(s).alias("state"), F.lit(f).alias("filter"), F.lit(w).cast("long").alias("orders"))
                               for s, f, w in lattice_edges(len(names))])).alias("edge")

    def count(which: Column, column: str = "rows") -> Column:
        return F.sum(F.when(which, F.col(column)).otherwise(0))

    edges = (masks.select("*", edge).select("part", "mask", "rows", *lost, "edge.*")
             .withColumn("bit", F.expr("shiftleft(1, filter)")).withColumn("fails", F.col("mask").bitwiseAND(F.col("bit")) != 0)
             .withColumn("gone", F.col("mask").bitwiseAND(F.col("state")) != 0).groupBy("part", "state", "filter", "orders")
             .agg(count(~F.col("gone") & ~F.col("fails")).alias("kept"), count(~F.col("gone") & F.col("fails")).alias("removed"),
                  count(F.col("gone") & F.col("fails")).alias("redundant"), count(F.col("mask") == F.col("bit")).alias("unique_fails"),
                  *[count(~F.col("gone") & F.col("fails"), name).alias(name) for name in lost]))
    values = edges.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    steps = rows.sparkSession.createDataFrame(order_steps(names), "filter_order string, step int, state int, filter int")
    return (edges.join(values, ["part", "filter"]).join(F.broadcast(steps), ["state", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"))
