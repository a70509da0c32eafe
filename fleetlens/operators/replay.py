"""Replay of the whole catalog change log, in seq order, on an empty catalog.

Whether a change is accepted depends on the catalog at that moment: a service upsert
needs its project to exist, an update needs its row, and so on.  Instead of folding
the log one change at a time (one task for the whole log), existence at a moment is
an as-of question: *is the last upsert of this key before seq s later than the last
delete matching it before s?*  Deletes may use ``all`` on any key, so each pattern
class of delete is looked up on the key columns it names.

The as-of lookup (``prior_max``) is distributed and skew-proof: the log is cut into
seq blocks; within a (group, block) a window gives the latest marker before each row,
and a per-(group, block) aggregate, prefix-combined over blocks, supplies what came
in earlier blocks.  No window partition holds more than one block of one group, and
the wildcard class (no group) only combines one row per block.

Existence only depends on upserts and deletes, so the three levels resolve in order:
projects, then services (whose upserts need projects), then modules (whose upserts
need services).  Instance lists are folded last, per (module, element).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.names import WILDCARD
from fleetlens.session import cut_lineage
from fleetlens.operators.catalog import (
    empty_list,
    KEYS,
    MODULE_KEY,
    PROJECT_KEY,
    SERVICE_KEY,
    apply_instance_changes,
    delete_class,
    instances_given,
    names_valid,
    pattern_classes,
)

# Operations each level accepts.
KNOWN_OPS = {
    "project": ("upsert", "update", "delete"),
    "service": ("upsert", "update", "delete"),
    "module": ("upsert", "update", "delete", "add_instances", "remove_instances"),
}

# Rows per seq block of the as-of lookups.
DEFAULT_BLOCK_ROWS = 1_000_000


@dataclass
class Replayed:
    """The catalog after the replay, its three tables, and the rejected changes."""

    catalog: DataFrame
    projects: DataFrame
    services: DataFrame
    modules: DataFrame
    rejects: DataFrame


def seq_blocks(changes: DataFrame, rows_per_block: int = DEFAULT_BLOCK_ROWS) -> tuple[DataFrame, int]:
    """Add ``_block``: equal seq ranges holding about ``rows_per_block`` rows each.

    Returns the frame and the number of blocks.
    """
    stats = changes.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                        F.count(F.lit(1)).alias("n")).first()
    if not stats or not stats["n"]:
        return changes.withColumn("_block", F.lit(0).cast("long")), 1
    span = int(stats["hi"]) - int(stats["lo"]) + 1
    width = max(1, math.ceil(span * rows_per_block / int(stats["n"])))
    blocks = (span + width - 1) // width
    return changes.withColumn("_block", F.floor((F.col("seq") - F.lit(int(stats["lo"]))) / F.lit(width))
                              .cast("long")), blocks


def prior_max(rows: DataFrame, base: DataFrame, group_cols: list[str], mark_col: str,
              out_col: str, single_block: bool = False) -> DataFrame:
    """``out_col``: greatest ``mark_col`` among rows of the same group with a smaller seq.

    ``mark_col`` is NULL on rows that mark nothing.  ``rows`` extends ``base`` with
    columns only; the per-block aggregate is taken from ``base`` so chained lookups
    grow the plan linearly.  Rows need ``seq`` and ``_block``.  When the whole log
    is one block, nothing comes from earlier blocks and the window alone answers.
    """
    within = (Window.partitionBy(*group_cols, "_block").orderBy("seq")
              .rowsBetween(Window.unboundedPreceding, -1))
    if single_block:
        return rows.withColumn(out_col, F.max(mark_col).over(within))
    rows = rows.withColumn("_in_block", F.max(mark_col).over(within))
    per_block = base.groupBy(*group_cols, "_block").agg(F.max(mark_col).alias("_block_max"))
    earlier = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = (per_block.withColumn("_before", F.max("_block_max").over(earlier))
                 .select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)],
                         F.col("_block").alias("_b"), "_before"))
    cond = [rows["_block"] == per_block["_b"]]
    cond += [rows[c].eqNullSafe(per_block[f"_g{i}"]) for i, c in enumerate(group_cols)]
    joined = rows.join(per_block, cond, "left").drop("_b", *[f"_g{i}" for i in range(len(group_cols))])
    return (joined.withColumn(out_col, F.greatest("_in_block", "_before"))
            .drop("_in_block", "_before"))


def _later(up: Column, deletes: list[Column]) -> Column:
    """An upsert at ``up`` is later than every delete (NULL meaning none)."""
    last_delete = F.greatest(*deletes) if len(deletes) > 1 else deletes[0]
    return up.isNotNull() & (last_delete.isNull() | (up > last_delete))


def _is(level: str, op: str) -> Column:
    return (F.col("level") == F.lit(level)) & (F.col("op") == F.lit(op))


def _deletes_in(key: list[str], named: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for c in key:
        wild = F.coalesce(F.col(c) == F.lit(WILDCARD), F.lit(False))
        cond = cond & (~wild if c in named else wild)
    return cond


def _existence(rows: DataFrame, level: str, key: list[str], upsert_ok: Column,
               out_col: str, single_block: bool = False) -> DataFrame:
    """``out_col``: whether the ``level`` row named by each row's key exists before it.

    The marker columns are computed once (and stored when the log spans several
    blocks); the result is stored, so later levels and every output of the replay
    start from stored rows.
    """
    marks = {"_m_up": (list(key), F.when(_is(level, "upsert") & upsert_ok, F.col("seq")))}
    for i, named in enumerate(pattern_classes(key)):
        marks[f"_m_del{i}"] = (list(named),
                               F.when(_is(level, "delete") & _deletes_in(key, named), F.col("seq")))
    base = rows.select("*", *[m.alias(name) for name, (_, m) in marks.items()])
    if not single_block:
        # Each lookup aggregates the base; stored rows keep the plan linear.
        base = cut_lineage(base)
    cur = base
    for name, (group, _) in marks.items():
        cur = prior_max(cur, base, group, name, f"{name}_prior", single_block)
    deletes = [F.col(f"{n}_prior") for n in marks if n != "_m_up"]
    cur = cur.withColumn(out_col, _later(F.col("_m_up_prior"), deletes))
    return cut_lineage(cur.drop(*marks, *[f"{n}_prior" for n in marks]))


def _alive_at_end(upserts: DataFrame, deletes: DataFrame, key: list[str]) -> DataFrame:
    """Keys whose last accepted upsert is later than every delete matching them."""
    alive = upserts.groupBy(*key).agg(F.max("seq").alias("_up"))
    dels = []
    for i, named in enumerate(pattern_classes(key)):
        name = f"_del{i}"
        cls = delete_class(deletes, key, named)
        if named:
            alive = alive.join(cls.groupBy(*named).agg(F.max("seq").alias(name)), list(named), "left")
        else:
            alive = alive.withColumn(name, cls.select(F.max("seq")).scalar())
        dels.append(name)
    return alive.where(_later(F.col("_up"), [F.col(d) for d in dels])).select(*key)


def replay_catalog(changes: DataFrame, rows_per_block: int = DEFAULT_BLOCK_ROWS) -> Replayed:
    """Replay every change in seq order; see the module doc.

    Checks, first failing first: ``invalid_op``, ``invalid_name`` (not for deletes),
    ``empty_instances`` (add and remove), ``missing_parent`` (upserts),
    ``missing_row`` (update, add, remove, and a project delete naming an absent
    project).  Service and module deletes are never rejected.
    """
    log = changes.select("seq", "op", "level", "project", "service", "module", "instances")
    op_ok = F.lit(False)
    for level, ops in KNOWN_OPS.items():
        op_ok = op_ok | (F.col("level") == F.lit(level)) & F.col("op").isin(*ops)
    op_ok = F.coalesce(op_ok, F.lit(False))
    names_ok = F.lit(True)
    for level, key in KEYS.items():
        names_ok = F.when((F.col("level") == F.lit(level)) & (F.col("op") != F.lit("delete")),
                          names_valid(key)).otherwise(names_ok)
    list_ok = F.when(F.col("op").isin("add_instances", "remove_instances"), instances_given()) \
        .otherwise(F.lit(True))
    static = (F.when(~op_ok, F.lit("invalid_op"))
              .when(~names_ok, F.lit("invalid_name"))
              .when(~list_ok, F.lit("empty_instances")))
    log, blocks = seq_blocks(log.withColumn("_static", static), rows_per_block)
    one = blocks == 1
    ok = log.where(F.col("_static").isNull())

    # Projects: exist before a change when upserted later than deleted (by name or all).
    p_rows = ok.where((F.col("level") == F.lit("project")) | _is("service", "upsert"))
    p_rows = _existence(p_rows, "project", PROJECT_KEY, F.lit(True), "_p_exists", one)
    service_upserts = p_rows.where(_is("service", "upsert")).select(
        "seq", "_block", *SERVICE_KEY, F.col("_p_exists").alias("_accepted"))
    p_rejects = p_rows.where(
        (_is("project", "update") | (_is("project", "delete")
                                     & (F.col("project") != F.lit(WILDCARD))))
        & ~F.col("_p_exists")).select("seq", F.lit("missing_row").alias("reason"))
    s_parent_rejects = service_upserts.where(~F.col("_accepted")).select(
        "seq", F.lit("missing_parent").alias("reason"))

    # Services: upserts count only when accepted; deletes match by pattern.
    s_rows = ok.where(((F.col("level") == F.lit("service")) & (F.col("op") != F.lit("upsert")))
                      | _is("module", "upsert")).select(
        "seq", "_block", "op", "level", *SERVICE_KEY, F.lit(None).cast("boolean").alias("_accepted"))
    s_rows = s_rows.unionByName(service_upserts.select(
        "seq", "_block", F.lit("upsert").alias("op"), F.lit("service").alias("level"),
        *SERVICE_KEY, "_accepted"))
    s_rows = _existence(s_rows, "service", SERVICE_KEY, F.coalesce(F.col("_accepted"), F.lit(False)),
                        "_s_exists", one)
    module_upsert_ok = s_rows.where(_is("module", "upsert")).select(
        "seq", F.col("_s_exists").alias("_accepted"))
    s_rejects = s_rows.where(_is("service", "update") & ~F.col("_s_exists")).select(
        "seq", F.lit("missing_row").alias("reason"))
    m_parent_rejects = module_upsert_ok.where(~F.col("_accepted")).select(
        "seq", F.lit("missing_parent").alias("reason"))

    # Modules.
    m_rows = ok.where(F.col("level") == F.lit("module")).join(module_upsert_ok, "seq", "left")
    m_rows = _existence(m_rows, "module", MODULE_KEY, F.coalesce(F.col("_accepted"), F.lit(False)),
                        "_m_exists", one)
    m_changes = F.col("op").isin("update", "add_instances", "remove_instances")
    m_rejects = m_rows.where(m_changes & ~F.col("_m_exists")).select(
        "seq", F.lit("missing_row").alias("reason"))

    # The catalog at the end of the log.
    projects = _alive_at_end(ok.where(_is("project", "upsert")),
                             ok.where(_is("project", "delete")), PROJECT_KEY)
    services = _alive_at_end(service_upserts.where(F.col("_accepted")),
                             ok.where(_is("service", "delete")), SERVICE_KEY)
    accepted_module_upserts = m_rows.where(_is("module", "upsert") & F.col("_accepted"))
    alive_modules = _alive_at_end(accepted_module_upserts, ok.where(_is("module", "delete")), MODULE_KEY)

    # Instance lists: the last accepted replace (upsert or update), then adds and removes after it.
    replaces = m_rows.where((_is("module", "upsert") & F.col("_accepted"))
                            | (_is("module", "update") & F.col("_m_exists")))
    base = (replaces.groupBy(*MODULE_KEY)
            .agg(F.max(F.struct(F.col("seq"), F.coalesce(F.col("instances"), empty_list())
                                .alias("instances"))).alias("_b"))
            .select(*MODULE_KEY, F.col("_b.seq").alias("_base_seq"), F.col("_b.instances").alias("instances"))
            .join(alive_modules, MODULE_KEY, "left_semi"))
    mods = (m_rows.where(F.col("op").isin("add_instances", "remove_instances") & F.col("_m_exists"))
            .join(base.select(*MODULE_KEY, "_base_seq"), MODULE_KEY, "inner")
            .where(F.col("seq") > F.col("_base_seq"))
            .select(*MODULE_KEY, "seq", "op", "instances"))
    modules = apply_instance_changes(base.select(*MODULE_KEY, "instances"), mods)

    static_rejects = log.where(F.col("_static").isNotNull()).select("seq", F.col("_static").alias("reason"))
    rejects = (static_rejects.unionByName(p_rejects).unionByName(s_parent_rejects)
               .unionByName(s_rejects).unionByName(m_parent_rejects).unionByName(m_rejects))

    return Replayed(catalog=catalog_rows(projects, services, modules), projects=projects,
                    services=services, modules=modules, rejects=rejects)


def catalog_rows(projects: DataFrame, services: DataFrame, modules: DataFrame) -> DataFrame:
    """The three tables as one: level, names (NULL below the level), instances of modules."""
    none = F.lit(None).cast("string")
    no_list = F.lit(None).cast("array<string>")
    return (projects.select(F.lit("project").alias("level"), "project", none.alias("service"),
                            none.alias("module"), no_list.alias("instances"))
            .unionByName(services.select(F.lit("service").alias("level"), "project", "service",
                                         none.alias("module"), no_list.alias("instances")))
            .unionByName(modules.select(F.lit("module").alias("level"), *MODULE_KEY, "instances")))
