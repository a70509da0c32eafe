"""Catalog jobs: the project > service > module views, built from the change log.

The single-kind jobs apply one kind of change to the snapshot the previous kind
built (upserts of projects, then services, then modules); ``replayed_catalog``
replays the whole log in order, each change checked against the catalog of its
moment.  Each job writes its snapshot and rejected changes and returns the snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import catalog as cat
from fleetlens.operators.inventory import Applied, empty
from fleetlens.operators.replay import catalog_rows, replay_catalog
from fleetlens.operators.rollups import module_rollup
from fleetlens.plans.common import REPORT_TIME, points, prepare, table
from fleetlens.plans.inventory import synced_mapping
from fleetlens.session import run_dir
from fleetlens.sinks.files import write_snapshot


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return table(spark, tables_dir, "view_changes")


def _store(spark: SparkSession, job: str, applied: Applied) -> DataFrame:
    out = run_dir(spark, job)
    write_snapshot(applied.rejects, f"{out}/rejects")
    return write_snapshot(applied.table, f"{out}/table")


def projects_upserted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects table from the project upserts; invalid names are rejected."""
    changes = cat.changes_of(_changes(spark, tables_dir), "project", "upsert")
    return _store(spark, "projects", cat.upsert_projects(empty(spark, schemas.PROJECTS), changes))


def services_upserted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services table from the service upserts, each needing its project."""
    projects = projects_upserted(spark, tables_dir)
    changes = cat.changes_of(_changes(spark, tables_dir), "service", "upsert")
    return _store(spark, "services",
                  cat.upsert_services(empty(spark, schemas.SERVICES), changes, projects))


def modules_upserted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modules table from the module upserts, each needing its service."""
    services = services_upserted(spark, tables_dir)
    changes = cat.changes_of(_changes(spark, tables_dir), "module", "upsert")
    return _store(spark, "modules",
                  cat.upsert_modules(empty(spark, schemas.MODULES), changes, services))


def platform_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The project named ``platform``."""
    return cat.get_projects(projects_upserted(spark, tables_dir), "platform")


def project_update_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project update: accepted, or the reason it is rejected."""
    projects = projects_upserted(spark, tables_dir)
    changes = cat.changes_of(_changes(spark, tables_dir), "project", "update")
    return cat.update_checks(projects, changes, cat.PROJECT_KEY)


def projects_after_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects left after the project deletes, applied in order."""
    projects = projects_upserted(spark, tables_dir)
    changes = cat.changes_of(_changes(spark, tables_dir), "project", "delete")
    return _store(spark, "projects_deleted", cat.delete_projects(projects, changes))


def services_named_svc1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services named ``svc-1`` in any project."""
    return cat.get_services(services_upserted(spark, tables_dir), "all", "svc-1")


def service_update_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each service update: accepted, or the reason it is rejected."""
    services = services_upserted(spark, tables_dir)
    changes = cat.changes_of(_changes(spark, tables_dir), "service", "update")
    return cat.update_checks(services, changes, cat.SERVICE_KEY)


def services_after_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services left after the service deletes (``all`` matches any value)."""
    services = services_upserted(spark, tables_dir)
    changes = cat.changes_of(_changes(spark, tables_dir), "service", "delete")
    return _store(spark, "services_deleted", cat.delete_services(services, changes))


def platform_mod1_modules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modules named ``mod-1`` in project ``platform``, any service."""
    return cat.get_modules(modules_upserted(spark, tables_dir), "platform", "all", "mod-1")


def modules_updated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modules after the module updates replaced instance lists of existing modules."""
    modules = modules_upserted(spark, tables_dir)
    changes = cat.changes_of(_changes(spark, tables_dir), "module", "update")
    return _store(spark, "modules_updated", cat.update_modules(modules, changes))


def modules_after_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modules left after the module deletes (``all`` matches any value)."""
    modules = modules_upserted(spark, tables_dir)
    changes = cat.changes_of(_changes(spark, tables_dir), "module", "delete")
    return _store(spark, "modules_deleted", cat.delete_modules(modules, changes))


def modules_with_added_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modules after the add-instances changes, in seq order."""
    modules = modules_upserted(spark, tables_dir)
    changes = cat.changes_of(_changes(spark, tables_dir), "module", "add_instances")
    return _store(spark, "modules_added", cat.add_module_instances(modules, changes))


def modules_with_removed_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modules after the remove-instances changes."""
    modules = modules_upserted(spark, tables_dir)
    changes = cat.changes_of(_changes(spark, tables_dir), "module", "remove_instances")
    return _store(spark, "modules_removed", cat.remove_module_instances(modules, changes))


def _replayed(spark: SparkSession, tables_dir: str):
    replayed = replay_catalog(_changes(spark, tables_dir))
    out = run_dir(spark, "catalog")
    projects = write_snapshot(replayed.projects, f"{out}/projects")
    services = write_snapshot(replayed.services, f"{out}/services")
    modules = write_snapshot(replayed.modules, f"{out}/modules")
    rejects = write_snapshot(replayed.rejects, f"{out}/rejects")
    catalog = write_snapshot(catalog_rows(projects, services, modules), f"{out}/catalog")
    return catalog, rejects, {"projects": projects, "services": services, "modules": modules}


def replayed_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole catalog after replaying the change log in order."""
    return _replayed(spark, tables_dir)[0]


def replay_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes the ordered replay rejects, with the first failing check."""
    return _replayed(spark, tables_dir)[1]


def stored_catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The projects, services and modules tables that the ordered replay stores, as one listing."""
    _, _, stored = _replayed(spark, tables_dir)
    rows = catalog_rows(**stored)
    return rows.select(F.concat("level", F.lit("s")).alias("snapshot"), *cat.MODULE_KEY, "instances")


def module_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog module resolved to the nodes where its application instances ran."""
    catalog = replayed_catalog(spark, tables_dir)
    modules = catalog.where(F.col("level") == F.lit("module"))
    mapping = synced_mapping(spark, tables_dir)
    elements = modules.select(*cat.MODULE_KEY, F.explode(F.array_distinct("instances")).alias("instance"))
    return (elements.join(mapping.select("instance", "node_ip"), "instance", "inner")
            .select(*cat.MODULE_KEY, "instance", "node_ip"))


def module_counter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last hour of every counter that a catalog module lists, in 1-minute buckets over all nodes."""
    _, _, stored = _replayed(spark, tables_dir)
    return module_rollup(stored["modules"], points(spark, tables_dir, "application", "1h"), "1h", REPORT_TIME)


def catalog_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog entries without their parent, listed counters that no node reports, reported ones that no module lists."""
    _, _, stored = _replayed(spark, tables_dir)
    return cat.audit_catalog(**stored, seen=synced_mapping(spark, tables_dir))


# DuckDB statements of the single-kind catalog jobs over the change log, kept as test oracles.
_VALID = "({c} <> '' AND {c} <> 'all')"


def _valid(*cols: str) -> str:
    return " AND ".join(_VALID.format(c=c) for c in cols)


PROJECTS_UPSERTED_SQL = f"""
SELECT DISTINCT project FROM view_changes
WHERE level = 'project' AND op = 'upsert' AND {_valid('project')}
"""
PLATFORM_PROJECT_SQL = f"SELECT * FROM ({PROJECTS_UPSERTED_SQL}) WHERE project = 'platform'"
PROJECT_UPDATE_CHECKS_SQL = f"""
SELECT seq, reason IS NULL AS accepted, reason FROM (
  SELECT seq, CASE WHEN NOT coalesce({_valid('project')}, false) THEN 'invalid_name'
                   WHEN project NOT IN (SELECT project FROM ({PROJECTS_UPSERTED_SQL})) THEN 'missing_row' END AS reason
  FROM view_changes WHERE level = 'project' AND op = 'update')
"""
SERVICES_UPSERTED_SQL = f"""
SELECT DISTINCT project, service FROM view_changes
WHERE level = 'service' AND op = 'upsert' AND {_valid('project', 'service')}
  AND project IN (SELECT project FROM ({PROJECTS_UPSERTED_SQL}))
"""
SERVICES_NAMED_SVC1_SQL = f"SELECT * FROM ({SERVICES_UPSERTED_SQL}) WHERE service = 'svc-1'"
SERVICE_UPDATE_CHECKS_SQL = f"""
SELECT seq, reason IS NULL AS accepted, reason FROM (
  SELECT c.seq, CASE WHEN NOT coalesce({_valid('c.project', 'c.service')}, false) THEN 'invalid_name'
                     WHEN s.project IS NULL THEN 'missing_row' END AS reason
  FROM view_changes c LEFT JOIN ({SERVICES_UPSERTED_SQL}) s ON c.project = s.project AND c.service = s.service
  WHERE c.level = 'service' AND c.op = 'update')
"""
SERVICES_AFTER_DELETES_SQL = f"""
SELECT * FROM ({SERVICES_UPSERTED_SQL}) s
WHERE NOT EXISTS (
  SELECT 1 FROM view_changes d WHERE d.level = 'service' AND d.op = 'delete'
    AND (d.project = 'all' OR d.project = s.project) AND (d.service = 'all' OR d.service = s.service))
"""
MODULES_UPSERTED_SQL = f"""
SELECT project, service, module, arg_max(coalesce(instances, []::VARCHAR[]), seq) AS instances
FROM view_changes
WHERE level = 'module' AND op = 'upsert' AND {_valid('project', 'service', 'module')}
  AND (project, service) IN (SELECT (project, service) FROM ({SERVICES_UPSERTED_SQL}))
GROUP BY project, service, module
"""
PLATFORM_MOD1_MODULES_SQL = f"SELECT * FROM ({MODULES_UPSERTED_SQL}) WHERE project = 'platform' AND module = 'mod-1'"
MODULES_UPDATED_SQL = f"""
SELECT m.project, m.service, m.module, coalesce(u.instances, m.instances) AS instances
FROM ({MODULES_UPSERTED_SQL}) m LEFT JOIN (
  SELECT project, service, module, arg_max(coalesce(instances, []::VARCHAR[]), seq) AS instances
  FROM view_changes WHERE level = 'module' AND op = 'update' AND {_valid('project', 'service', 'module')}
  GROUP BY ALL) u
ON m.project = u.project AND m.service = u.service AND m.module = u.module
"""
MODULES_AFTER_DELETES_SQL = f"""
SELECT * FROM ({MODULES_UPSERTED_SQL}) m
WHERE NOT EXISTS (
  SELECT 1 FROM view_changes d WHERE d.level = 'module' AND d.op = 'delete'
    AND (d.project = 'all' OR d.project = m.project) AND (d.service = 'all' OR d.service = m.service)
    AND (d.module = 'all' OR d.module = m.module))
"""
