"""Each packaged job against its DuckDB statement over the same landed tables (sf0.01)."""

from __future__ import annotations

import duckdb
import pytest

from fleetlens.operators.shape import HOST_INPUTS
from fleetlens.plans import analysis, catalog, dashboard, ingest, inventory, rollups
from tests.conftest import norm, rows_of

TABLES = ["points", "counter_lines", "view_changes", *[spec.table for spec in HOST_INPUTS.values()]]

CASES = {
    "counter_tick_sums": (ingest.counter_tick_sums, ingest.COUNTER_TICK_SUMS_SQL),
    "cpu_last_day": (rollups.cpu_last_day, rollups.CPU_LAST_DAY_SQL),
    "memory_last_week": (rollups.memory_last_week, rollups.MEMORY_LAST_WEEK_SQL),
    "filesystem_last_month": (rollups.filesystem_last_month, rollups.FILESYSTEM_LAST_MONTH_SQL),
    "net_last_quarter": (rollups.net_last_quarter, rollups.NET_LAST_QUARTER_SQL),
    "page_last_week": (rollups.page_last_week, rollups.PAGE_LAST_WEEK_SQL),
    "process_last_month": (rollups.process_last_month, rollups.PROCESS_LAST_MONTH_SQL),
    "interfaces_last_hour": (rollups.interfaces_last_hour, rollups.INTERFACES_LAST_HOUR_SQL),
    "application_fleet_week": (rollups.application_fleet_week, rollups.APPLICATION_FLEET_WEEK_SQL),
    "orders_created_on_hub_month": (rollups.orders_created_on_hub_month,
                                    rollups.ORDERS_CREATED_ON_HUB_MONTH_SQL),
    "cpu_on_hub_last_day": (rollups.cpu_on_hub_last_day, rollups.CPU_ON_HUB_LAST_DAY_SQL),
    "memory_of_single_nodes": (rollups.memory_of_single_nodes, rollups.MEMORY_OF_SINGLE_NODES_SQL),
    "points_for_keeping": (rollups.points_for_keeping, rollups.POINTS_FOR_KEEPING_SQL),
    "field_names_by_node": (inventory.field_names_by_node, inventory.FIELD_NAMES_BY_NODE_SQL),
    "samples_to_dashboard": (dashboard.samples_to_dashboard, dashboard.DASHBOARD_SQL),
    "readings_out_of_line": (analysis.readings_out_of_line, analysis.READINGS_OUT_OF_LINE_SQL),
    "systems_over_time": (analysis.systems_over_time, analysis.SYSTEMS_OVER_TIME_SQL),
    "measures_moving_with_counters": (analysis.measures_moving_with_counters, analysis.MEASURES_MOVING_WITH_COUNTERS_SQL),
    "silent_nodes": (inventory.silent_nodes, inventory.SILENT_NODES_SQL),
    "synced_nodes": (inventory.synced_nodes, inventory.SYNCED_NODES_SQL),
    "all_nodes": (inventory.all_nodes, inventory.ALL_NODES_SQL),
    "nodes_after_deletes": (inventory.nodes_after_deletes, inventory.NODES_AFTER_DELETES_SQL),
    "synced_applications": (inventory.synced_applications, inventory.SYNCED_APPLICATIONS_SQL),
    "application_named": (inventory.application_named, inventory.APPLICATION_NAMED_SQL),
    "applications_after_deletes": (inventory.applications_after_deletes,
                                   inventory.APPLICATIONS_AFTER_DELETES_SQL),
    "applications_matching": (inventory.applications_matching, inventory.APPLICATIONS_MATCHING_SQL),
    "synced_mapping": (inventory.synced_mapping, inventory.SYNCED_MAPPING_SQL),
    "hub_applications": (inventory.hub_applications, inventory.HUB_APPLICATIONS_SQL),
    "api_request_nodes": (inventory.api_request_nodes, inventory.API_REQUEST_NODES_SQL),
    "recent_placements": (inventory.recent_placements, inventory.RECENT_PLACEMENTS_SQL),
    "host_measurements": (inventory.host_measurements, inventory.HOST_MEASUREMENTS_SQL),
    "fleet_field_names": (inventory.fleet_field_names, inventory.FLEET_FIELD_NAMES_SQL),
    "hub_counter_keys": (inventory.hub_counter_keys, inventory.HUB_COUNTER_KEYS_SQL),
    "projects_upserted": (catalog.projects_upserted, catalog.PROJECTS_UPSERTED_SQL),
    "platform_project": (catalog.platform_project, catalog.PLATFORM_PROJECT_SQL),
    "project_update_checks": (catalog.project_update_checks, catalog.PROJECT_UPDATE_CHECKS_SQL),
    "services_upserted": (catalog.services_upserted, catalog.SERVICES_UPSERTED_SQL),
    "services_named_svc1": (catalog.services_named_svc1, catalog.SERVICES_NAMED_SVC1_SQL),
    "service_update_checks": (catalog.service_update_checks, catalog.SERVICE_UPDATE_CHECKS_SQL),
    "services_after_deletes": (catalog.services_after_deletes, catalog.SERVICES_AFTER_DELETES_SQL),
    "modules_upserted": (catalog.modules_upserted, catalog.MODULES_UPSERTED_SQL),
    "platform_mod1_modules": (catalog.platform_mod1_modules, catalog.PLATFORM_MOD1_MODULES_SQL),
    "modules_updated": (catalog.modules_updated, catalog.MODULES_UPDATED_SQL),
    "modules_after_deletes": (catalog.modules_after_deletes, catalog.MODULES_AFTER_DELETES_SQL),
}

ORDERED = {"cpu_on_hub_last_day", "interfaces_last_hour", "orders_created_on_hub_month", "application_fleet_week"}


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()


def _rounded(con, relation: str) -> str:
    """The relation with double columns rounded, so engines' summation order does not matter."""
    cols = con.execute(f"DESCRIBE {relation}").fetchall()
    exprs = [f"round({c[0]}, 6) AS {c[0]}" if c[1] in ("DOUBLE", "FLOAT") else c[0] for c in cols]
    return f"SELECT {', '.join(exprs)} FROM {relation}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, duck, tmp_path, name):
    job, sql = CASES[name]
    out = tmp_path / name
    job(spark, sf001).write.parquet(str(out))
    duck.execute(f"CREATE OR REPLACE TEMP VIEW got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    duck.execute(f"CREATE OR REPLACE TEMP VIEW want AS {sql}")
    got, want = _rounded(duck, "got"), _rounded(duck, "want")
    n_got = duck.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = duck.execute("SELECT count(*) FROM want").fetchone()[0]
    assert n_got == n_want
    assert duck.execute(f"SELECT count(*) FROM ({got} EXCEPT ALL {want})").fetchone()[0] == 0
    assert duck.execute(f"SELECT count(*) FROM ({want} EXCEPT ALL {got})").fetchone()[0] == 0


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_rollup_order_matches_sql(spark, sf001, duck, name):
    job, sql = CASES[name]
    got = [r[:-1] for r in rows_of(job(spark, sf001))]
    want = [tuple(norm(v) for v in r)[:-1] for r in duck.execute(sql).fetchall()]
    assert got == want
