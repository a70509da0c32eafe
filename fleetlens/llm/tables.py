"""Steps that several operators share: stored intermediate tables and groups cut to bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import run_dir


def store(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it from there.

    This cuts the lineage: a lost executor costs a read, not the steps before it.
    """
    path = run_dir(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hand_back() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frugal(task: Callable) -> Callable:
    """A function for ``mapInArrow`` that gives its free memory back to the machine when its task ends.

    Spark's Python workers live on for later tasks, and would keep it all that time.
    """
    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            _hand_back()

    return run


def frugal_group(task: Callable) -> Callable:
    """The same for a function for ``applyInArrow``, after each group."""
    @wraps(task)
    def run(table: pa.Table) -> pa.Table:
        try:
            return task(table)
        finally:
            _hand_back()

    return run


def block_pairs(rows: DataFrame, keys: list[str], row_id: str, weight: str, most: int) -> DataFrame:
    """Deal large groups out so that any two rows of a group still meet somewhere.

    A group whose ``weight`` sums to over ``most`` is dealt into slices of about that weight by a hash
    of ``row_id``; each row goes to every pair of slices that holds its own.  Adds ``slice``, ``low``
    and ``high``: rows of equal keys, low and high belong together, at most two slices of them.
    """
    parts = (rows.groupBy(*keys).agg(F.ceil(F.sum(weight) / most).cast("int").alias("parts"))
             .where("parts > 1"))
    dealt = (rows.join(parts, keys, "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("slice", F.pmod(F.xxhash64(row_id), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    return (dealt.withColumn("low", F.least("slice", "other")).withColumn("high", F.greatest("slice", "other"))
            .drop("parts", "other"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` with the largest ``n``: every row down to the least ``n`` that keeps them within ``most``."""
    # One row for each distinct count, of which there are few; at most ``most`` are read.
    by_count = counts.groupBy("n").agg(F.count("*").alias("rows")).orderBy(F.desc("n"))
    total, least = 0, None
    for row in by_count.toLocalIterator():
        total += row["rows"]
        if total > most:
            break
        least = row["n"]
    return counts.where(F.lit(False) if least is None else F.col("n") >= least)
