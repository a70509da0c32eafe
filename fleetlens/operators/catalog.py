"""The project > service > module catalog, changed by tables of changes.

Each operator applies the changes of one kind to a snapshot and returns the new
snapshot with the rejected changes (``seq``, ``reason``).  Names are valid when
non-empty and not ``all``, compared exactly.  Module instance lists keep their order
and repeats; NULL lists are stored as empty lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.names import WILDCARD, valid_name
from fleetlens.operators.inventory import Applied

PROJECT_KEY = ["project"]
SERVICE_KEY = ["project", "service"]
MODULE_KEY = ["project", "service", "module"]
KEYS = {"project": PROJECT_KEY, "service": SERVICE_KEY, "module": MODULE_KEY}

def empty_list():
    """An empty instance list."""
    return F.array().cast("array<string>")


def changes_of(changes: DataFrame, level: str, op: str) -> DataFrame:
    """Rows of the change log for one level and operation."""
    return changes.where((F.col("level") == F.lit(level)) & (F.col("op") == F.lit(op)))


def names_valid(key: list[str]) -> Column:
    cond = F.lit(True)
    for c in key:
        cond = cond & valid_name(F.col(c))
    return cond


def instances_given(col: str = "instances") -> Column:
    return F.coalesce(F.size(F.col(col)) > 0, F.lit(False))


def _first_failing(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    reason = None
    for ok, name in checks:
        reason = F.when(~ok, F.lit(name)) if reason is None else reason.when(~ok, F.lit(name))
    return reason


def _present(table: DataFrame, key: list[str]) -> DataFrame:
    return table.select(*key).distinct().withColumn("_present", F.lit(True))


def _with_presence(changes: DataFrame, table: DataFrame, key: list[str]) -> DataFrame:
    joined = changes.join(_present(table, key), key, "left")
    return joined.withColumn("_present", F.coalesce(F.col("_present"), F.lit(False)))


def check_parents(changes: DataFrame, parents: DataFrame, key: list[str],
                  reason: str = "missing_parent") -> tuple[DataFrame, DataFrame]:
    """Split changes into those whose parent row (by ``key``) exists and rejected ones.

    A semi join keeps the first part and an anti join gives the second, with
    ``seq`` and ``reason``.
    """
    parent_keys = parents.select(*key).distinct()
    accepted = changes.join(parent_keys, key, "left_semi")
    rejects = changes.join(parent_keys, key, "left_anti").select("seq", F.lit(reason).alias("reason"))
    return accepted, rejects


def _split(checked: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    checked = checked.withColumn("_reason", reason)
    accepted = checked.where(F.col("_reason").isNull())
    rejects = checked.where(F.col("_reason").isNotNull()).select("seq", F.col("_reason").alias("reason"))
    return accepted, rejects


# ---------------------------------------------------------------- upserts


def upsert_projects(projects: DataFrame, changes: DataFrame) -> Applied:
    """Insert each valid project name; a repeat changes nothing."""
    accepted, rejects = _split(changes, _first_failing([(names_valid(PROJECT_KEY), "invalid_name")]))
    table = projects.select("project").unionByName(accepted.select("project")).distinct()
    return Applied(table, rejects)


def upsert_services(services: DataFrame, changes: DataFrame, projects: DataFrame) -> Applied:
    """Insert services with valid names whose project exists."""
    checked = _with_presence(changes, projects, PROJECT_KEY)
    accepted, rejects = _split(checked, _first_failing([
        (names_valid(SERVICE_KEY), "invalid_name"),
        (F.col("_present"), "missing_parent"),
    ]))
    table = services.select(*SERVICE_KEY).unionByName(accepted.select(*SERVICE_KEY)).distinct()
    return Applied(table, rejects)


def _latest_lists(rows: DataFrame) -> DataFrame:
    """Per module, the instances of the row with the greatest ``seq`` (NULL as [])."""
    best = rows.groupBy(*MODULE_KEY).agg(
        F.max(F.struct(F.col("seq"), F.coalesce(F.col("instances"), empty_list()).alias("instances")))
        .alias("_best"))
    return best.select(*MODULE_KEY, F.col("_best.instances").alias("instances"))


def upsert_modules(modules: DataFrame, changes: DataFrame, services: DataFrame) -> Applied:
    """Insert or replace modules whose names are valid and whose service exists.

    A module takes the instances of its accepted upsert with the greatest seq, as
    given; stored modules without an upsert keep theirs.
    """
    checked = _with_presence(changes, services, SERVICE_KEY)
    accepted, rejects = _split(checked, _first_failing([
        (names_valid(MODULE_KEY), "invalid_name"),
        (F.col("_present"), "missing_parent"),
    ]))
    stored = modules.select(*MODULE_KEY, F.lit(None).cast("long").alias("seq"), "instances")
    rows = stored.unionByName(accepted.select(*MODULE_KEY, "seq", "instances"))
    return Applied(_latest_lists(rows), rejects)


# ---------------------------------------------------------------- updates


def update_checks(table: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """One row per change: ``seq``, ``accepted``, ``reason`` (invalid_name, else missing_row)."""
    checked = _with_presence(changes, table, key)
    reason = _first_failing([(names_valid(key), "invalid_name"), (F.col("_present"), "missing_row")])
    return checked.select("seq", reason.isNull().alias("accepted"), reason.alias("reason"))


def update_projects(projects: DataFrame, changes: DataFrame) -> Applied:
    """A project row is only its key: an update is an existence check, the table is unchanged."""
    checks = update_checks(projects, changes, PROJECT_KEY)
    return Applied(projects, checks.where(~F.col("accepted")).select("seq", "reason"))


def update_services(services: DataFrame, changes: DataFrame) -> Applied:
    """Existence checks of services; parents are not checked and the table is unchanged."""
    checks = update_checks(services, changes, SERVICE_KEY)
    return Applied(services, checks.where(~F.col("accepted")).select("seq", "reason"))


def update_modules(modules: DataFrame, changes: DataFrame) -> Applied:
    """Replace instances of existing modules; the latest accepted update wins, nothing is inserted."""
    checked = _with_presence(changes, modules, MODULE_KEY)
    accepted, rejects = _split(checked, _first_failing([
        (names_valid(MODULE_KEY), "invalid_name"),
        (F.col("_present"), "missing_row"),
    ]))
    stored = modules.select(*MODULE_KEY, F.lit(None).cast("long").alias("seq"), "instances")
    rows = stored.unionByName(accepted.select(*MODULE_KEY, "seq", "instances"))
    return Applied(_latest_lists(rows), rejects)


# ---------------------------------------------------------------- deletes


def pattern_classes(key: list[str]) -> list[tuple[str, ...]]:
    """Every subset of key columns a delete may name exactly (the rest are ``all``)."""
    classes: list[tuple[str, ...]] = [()]
    for c in key:
        classes = [cls + (c,) for cls in classes] + classes
    return classes


def delete_class(changes: DataFrame, key: list[str], named: tuple[str, ...]) -> DataFrame:
    """Deletes naming exactly the columns ``named``, ``all`` on the others."""
    cond = F.lit(True)
    for c in key:
        is_wild = F.coalesce(F.col(c) == F.lit(WILDCARD), F.lit(False))
        cond = cond & (~is_wild if c in named else is_wild)
    return changes.where(cond)


def delete_matching(table: DataFrame, deletes: DataFrame, key: list[str]) -> DataFrame:
    """Rows not matched by any delete, where ``all`` in a delete matches any value.

    One anti join per pattern class on the columns it names; the all-wildcard class
    reduces to an EXISTS test.  No delete is multiplied against the table.
    """
    kept = table
    for named in pattern_classes(key):
        cls = delete_class(deletes, key, named)
        if named:
            kept = kept.join(cls.select(*named).distinct(), list(named), "left_anti")
        else:
            kept = kept.where(~cls.exists())
    return kept


def delete_services(services: DataFrame, changes: DataFrame) -> Applied:
    """Pattern deletes, never rejected, no cascade to modules."""
    table = delete_matching(services, changes, SERVICE_KEY)
    return Applied(table, changes.where(F.lit(False)).select("seq", F.lit(None).cast("string").alias("reason")))


def delete_modules(modules: DataFrame, changes: DataFrame) -> Applied:
    """Pattern deletes, never rejected."""
    table = delete_matching(modules, changes, MODULE_KEY)
    return Applied(table, changes.where(F.lit(False)).select("seq", F.lit(None).cast("string").alias("reason")))


def delete_projects(projects: DataFrame, changes: DataFrame) -> Applied:
    """Project deletes in seq order, no cascade; see inventory.delete_keys."""
    from fleetlens.operators.inventory import delete_keys

    deletes = changes.select("seq", F.col("project").alias("key"))
    return delete_keys(projects, deletes, "project")


# ---------------------------------------------------------------- instance lists


def apply_instance_changes(modules: DataFrame, mods: DataFrame) -> DataFrame:
    """Apply add and remove changes, in seq order, to module instance lists.

    ``mods`` has the module key, ``seq``, ``op`` (``add_instances`` or
    ``remove_instances``) and ``instances``.  An add appends each element not yet in
    the list, once, in the change's order; a remove drops every occurrence.

    The fold is computed per (module, element) instead of per module, so a module
    with many changes is spread over many tasks: an element of the stored list
    survives unless a remove names it; an element is appended at its first add
    after its last remove (or at its first add, when it was never in the list and
    never removed).  Survivors keep their order and repeats; appended elements
    follow in the order of their adds.  Only each module's resulting list is
    gathered into one row.
    """
    base = modules.select(*MODULE_KEY, F.coalesce(F.col("instances"), empty_list()).alias("instances"))
    changed = mods.select(*MODULE_KEY, "seq", "op",
                          F.posexplode(F.coalesce(F.col("instances"), empty_list())).alias("pos", "x"))
    last_remove = (changed.where(F.col("op") == F.lit("remove_instances"))
                   .groupBy(*MODULE_KEY, "x").agg(F.max("seq").alias("_removed")))
    adds = (changed.where(F.col("op") == F.lit("add_instances"))
            .join(last_remove, [*MODULE_KEY, "x"], "left")
            .where(F.col("_removed").isNull() | (F.col("seq") > F.col("_removed")))
            .groupBy(*MODULE_KEY, "x")
            .agg(F.min(F.struct("seq", "pos")).alias("_at")))
    stored = base.select(*MODULE_KEY, F.posexplode("instances").alias("i", "x"))
    survivors = stored.join(last_remove.select(*MODULE_KEY, "x"), [*MODULE_KEY, "x"], "left_anti")
    appended = adds.join(survivors.select(*MODULE_KEY, "x").distinct(), [*MODULE_KEY, "x"], "left_anti")
    ordered = survivors.select(*MODULE_KEY, F.struct(F.lit(0).alias("part"), F.col("i").cast("long").alias("a"),
                                                      F.lit(0).cast("long").alias("b")).alias("_o"), "x").unionByName(
        appended.select(*MODULE_KEY, F.struct(F.lit(1).alias("part"), F.col("_at.seq").alias("a"),
                                              F.col("_at.pos").cast("long").alias("b")).alias("_o"), "x"))
    lists = (ordered.groupBy(*MODULE_KEY)
             .agg(F.array_sort(F.collect_list(F.struct("_o", "x"))).alias("_l"))
             .select(*MODULE_KEY, F.transform("_l", lambda e: e["x"]).alias("_new")))
    return (base.join(lists, MODULE_KEY, "left")
            .select(*MODULE_KEY, F.coalesce(F.col("_new"), empty_list()).alias("instances")))


def _instance_change(modules: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    checked = _with_presence(changes, modules, MODULE_KEY)
    return _split(checked, _first_failing([
        (names_valid(MODULE_KEY), "invalid_name"),
        (instances_given(), "empty_instances"),
        (F.col("_present"), "missing_row"),
    ]))


def add_module_instances(modules: DataFrame, changes: DataFrame) -> Applied:
    """Append instances an existing module does not list yet, in seq order."""
    accepted, rejects = _instance_change(modules, changes)
    mods = accepted.select(*MODULE_KEY, "seq", F.lit("add_instances").alias("op"), "instances")
    return Applied(apply_instance_changes(modules, mods), rejects)


def remove_module_instances(modules: DataFrame, changes: DataFrame) -> Applied:
    """Drop every occurrence of the given instances from existing modules."""
    accepted, rejects = _instance_change(modules, changes)
    mods = accepted.select(*MODULE_KEY, "seq", F.lit("remove_instances").alias("op"), "instances")
    return Applied(apply_instance_changes(modules, mods), rejects)


# ---------------------------------------------------------------- lookups


def lookup(table: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Rows equal to each given value, where ``all`` drops that condition.

    An empty value is an error and finds nothing.
    """
    if any(not v for v in values):
        return table.where(F.lit(False))
    for c, v in zip(key, values):
        if v != WILDCARD:
            table = table.where(F.col(c) == F.lit(v))
    return table


def get_projects(projects: DataFrame, project: str) -> DataFrame:
    return lookup(projects, PROJECT_KEY, [project])


def get_services(services: DataFrame, project: str, service: str) -> DataFrame:
    return lookup(services, SERVICE_KEY, [project, service])


def get_modules(modules: DataFrame, project: str, service: str, module: str) -> DataFrame:
    return lookup(modules, MODULE_KEY, [project, service, module])


# ---------------------------------------------------------------- audit


def audit_catalog(projects: DataFrame, services: DataFrame, modules: DataFrame, seen: DataFrame) -> DataFrame:
    """What does not fit together in the catalog, and between it and the counters ``seen`` (``instance``) in the fleet.

    - ``missing_project``: a service whose project is not in the catalog;
    - ``missing_service``: a module whose service is not in the catalog;
    - ``unseen_instance``: a counter that a module lists and no node reports;
    - ``unlisted_instance``: a counter that a node reports and no module lists.

    Names the finding does not have are NULL.  An entry may have several findings, and a counter listed
    twice in a module gives one; a NULL in a list gives none.  All sides are reduced to distinct keys
    before they meet.
    """
    def finding(rows: DataFrame, name: str) -> DataFrame:
        names = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in (*MODULE_KEY, "instance")]
        return rows.select(F.lit(name).alias("finding"), *names)

    seen = seen.select("instance").where(F.col("instance") != F.lit("")).distinct()
    listed = (modules.select(*MODULE_KEY, F.explode(F.array_distinct("instances")).alias("instance"))
              .where(F.col("instance").isNotNull()))
    return (finding(services.select(*SERVICE_KEY).join(projects, PROJECT_KEY, "left_anti"), "missing_project")
            .unionByName(finding(modules.select(*MODULE_KEY).join(services, SERVICE_KEY, "left_anti"), "missing_service"))
            .unionByName(finding(listed.join(seen, "instance", "left_anti"), "unseen_instance"))
            .unionByName(finding(seen.join(listed.select("instance").distinct(), "instance", "left_anti"), "unlisted_instance")))
