"""Contiguous shards of nearly equal size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import store

# Rows of one stretch of the global order; each stretch is summed in one task.
STRETCH_ROWS = 100_000


def balanced_shards(rows: DataFrame, size: Column, order: list[str], shards: int) -> DataFrame:
    """Cut ``rows`` into ``shards`` contiguous runs of nearly equal total ``size``.

    The rows are put in one global order by ``order`` (which should tell rows apart), dealt into stretches
    of it; sums within a stretch plus the totals of the stretches before it give every row its place in
    all bytes, and the shard is the equal target that place falls into.  No shard differs from the target
    by more than one row's size.  Adds ``shard`` (from 0) and ``slot`` (place in the shard, from 0); columns so
    called are replaced.
    Null sizes count as 0; an empty table gives an empty result.  ``order`` columns may hold nulls.

    Give narrow rows: they are sorted, and stored once so that every later step sees the same stretches.
    """
    spark = rows.sparkSession
    others = [c for c in rows.columns if c not in ("shard", "slot")]
    stretches = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // STRETCH_ROWS + 1)
    placed = store(rows.withColumn("_size", F.coalesce(size.cast("long"), F.lit(0)))
                   .repartitionByRange(stretches, *order).withColumn("_stretch", F.spark_partition_id()), "shards")
    totals = placed.groupBy("_stretch").agg(F.sum("_size").alias("_bytes"), F.count("*").alias("_rows"))
    before = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each stretch.
    starts = totals.select("_stretch", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_bytes", "_rows")),
                           F.sum("_bytes").over(Window.partitionBy(F.lit(0))).alias("_all"))
    within = Window.partitionBy("_stretch").orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, -1)
    cut = (placed.withColumn("_own", F.coalesce(F.sum("_size").over(running), F.lit(0)))
           .withColumn("_place", F.row_number().over(within) - 1)
           .join(F.broadcast(starts), "_stretch")
           # The middle of the row decides, so that a row of size 0 at the very end has a shard too.
           .withColumn("shard", F.least(F.lit(shards - 1), F.floor(
               (F.col("_bytes") + F.col("_own") + F.col("_size") / 2) * shards / F.greatest("_all", F.lit(1)))).cast("int"))
           .withColumn("_place", F.col("_rows") + F.col("_place")))
    cut = store(cut.select(*others, "shard", "_place"), "shards")
    first = cut.groupBy("shard").agg(F.min("_place").alias("_first"))
    return (cut.join(F.broadcast(first), "shard").withColumn("slot", F.col("_place") - F.col("_first"))
            .select(*others, "shard", "slot"))
