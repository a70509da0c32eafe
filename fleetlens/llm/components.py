"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import store


def _mark(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node hands its larger neighbours to its smallest one."""
    both = edges.union(edges.select("b", "a"))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node hands its smaller neighbours and itself to the smallest one."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every id that ``links`` (two columns of ids) joins with another.

    Returns ``id`` and ``component``, the smallest id reachable; ids without a link to another are
    left out.  Self-links and nulls are ignored.  Each pass is stored, and the passes grow with the
    logarithm of a component's diameter, not with its size.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    edges = store(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                  .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "components")
    mark = _mark(edges)
    while mark[0]:
        edges = store(_small_star(_large_star(edges)), "components")
        before, mark = mark, _mark(edges)
        if before == mark:
            break
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
