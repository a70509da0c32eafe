"""Name rules of the inventory and the catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The key value that stands for "any value" in lookups and deletes that allow it.
WILDCARD = "all"


def valid_name(name: Column) -> Column:
    """A stored name must be non-empty and not the wildcard, compared exactly."""
    return F.coalesce((name != F.lit("")) & (name != F.lit(WILDCARD)), F.lit(False))


def match_key(column: Column, value: str | None, wildcard: bool = True) -> Column:
    """Equality with a bound literal; the wildcard drops the condition when allowed."""
    if wildcard and value == WILDCARD:
        return F.lit(True)
    return column == F.lit(value)


def placement_key(instance: Column, node_ip: Column) -> Column:
    """Key of a placement: ``instance@node_ip``."""
    return F.concat(instance, F.lit("@"), node_ip)


def is_regex(spark, pattern: str) -> bool:
    """Whether ``pattern`` is a regular expression that ``rlike`` takes."""
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern)
        return True
    except Exception:
        return False
