"""Catalog operators: edge cases on small built rows, and the replay against a sequential fold."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st

from fleetlens import schemas
from fleetlens.operators import catalog as cat
from fleetlens.operators.replay import KNOWN_OPS, replay_catalog
from fleetlens.sources.tables import read_table
from tests.conftest import sorted_rows


def changes_df(spark, rows):
    """Rows: (seq, op, level, project, service, module, instances)."""
    full = [(seq, None, op, level, p, s, m, inst) for seq, op, level, p, s, m, inst in rows]
    return spark.createDataFrame(full, schemas.VIEW_CHANGES)


def modules_df(spark, rows):
    return spark.createDataFrame(rows, schemas.MODULES)


def module_lists(df):
    return {(r.project, r.service, r.module): list(r.instances) for r in df.collect()}


def test_add_appends_only_missing_elements_in_order(spark):
    modules = modules_df(spark, [("p", "s", "m", ["a", "a", "b"])])
    changes = changes_df(spark, [(1, "add_instances", "module", "p", "s", "m", ["c", "b", "c"])])
    applied = cat.add_module_instances(modules, changes)
    assert module_lists(applied.table) == {("p", "s", "m"): ["a", "a", "b", "c"]}
    assert applied.rejects.count() == 0


def test_remove_drops_every_occurrence(spark):
    modules = modules_df(spark, [("p", "s", "m", ["a", "a", "b"])])
    changes = changes_df(spark, [(1, "remove_instances", "module", "p", "s", "m", ["b"])])
    assert module_lists(cat.remove_module_instances(modules, changes).table) == {("p", "s", "m"): ["a", "a"]}


def test_instance_changes_reject_in_order(spark):
    modules = modules_df(spark, [("p", "s", "m", ["a"])])
    changes = changes_df(spark, [
        (1, "add_instances", "module", "p", "all", "m", ["x"]),
        (2, "add_instances", "module", "p", "s", "m", []),
        (3, "add_instances", "module", "p", "s", "m", None),
        (4, "add_instances", "module", "p", "s", "zz", ["x"]),
        (5, "add_instances", "module", "p", "s", "m", ["x", "a"]),
    ])
    applied = cat.add_module_instances(modules, changes)
    assert sorted(applied.rejects.collect()) == [(1, "invalid_name"), (2, "empty_instances"),
                                                 (3, "empty_instances"), (4, "missing_row")]
    assert module_lists(applied.table) == {("p", "s", "m"): ["a", "x"]}


def test_upsert_services_needs_valid_names_and_parent(spark):
    projects = spark.createDataFrame([("p",)], schemas.PROJECTS)
    changes = changes_df(spark, [
        (1, "upsert", "service", "p", "s", None, None),
        (2, "upsert", "service", "q", "s", None, None),
        (3, "upsert", "service", "p", "", None, None),
        (4, "upsert", "service", "p", "all", None, None),
        (5, "upsert", "service", "p", " s", None, None),
    ])
    applied = cat.upsert_services(spark.createDataFrame([], schemas.SERVICES), changes, projects)
    assert sorted(applied.table.collect()) == [("p", " s"), ("p", "s")]
    assert sorted(applied.rejects.collect()) == [(2, "missing_parent"), (3, "invalid_name"),
                                                 (4, "invalid_name")]


def test_get_modules_wildcard_on_service(spark):
    modules = modules_df(spark, [("p", "s1", "m", ["a"]), ("p", "s2", "m", []), ("q", "s1", "m", []),
                                 ("p", "s1", "n", [])])
    got = cat.get_modules(modules, "p", "all", "m")
    assert sorted((r.project, r.service, r.module) for r in got.collect()) == [("p", "s1", "m"), ("p", "s2", "m")]
    assert cat.get_modules(modules, "p", "", "m").count() == 0


def test_delete_patterns_and_no_cascade(spark):
    modules = modules_df(spark, [("p", "s1", "m", []), ("p", "s2", "m", []), ("q", "s1", "m", []),
                                 ("q", "s1", "n", [])])
    deletes = changes_df(spark, [(1, "delete", "module", "all", "s1", "m", None)])
    left = cat.delete_modules(modules, deletes).table
    assert sorted((r.project, r.service, r.module) for r in left.collect()) == [("p", "s2", "m"), ("q", "s1", "n")]
    everything = changes_df(spark, [(1, "delete", "module", "all", "all", "all", None)])
    assert cat.delete_modules(modules, everything).table.count() == 0


def test_project_deletes_in_order(spark):
    projects = spark.createDataFrame([("a",), ("b",), ("c",)], schemas.PROJECTS)
    deletes = changes_df(spark, [
        (1, "delete", "project", "a", None, None, None),
        (2, "delete", "project", "a", None, None, None),
        (3, "delete", "project", "zz", None, None, None),
        (4, "delete", "project", "all", None, None, None),
        (5, "delete", "project", "b", None, None, None),
    ])
    applied = cat.delete_projects(projects, deletes)
    assert applied.table.count() == 0
    assert sorted((r.seq, r.reason) for r in applied.rejects.collect()) == [
        (2, "missing_row"), (3, "missing_row"), (5, "missing_row")]


# ---------------------------------------------------------------- replay


def _valid(name):
    return name is not None and name != "" and name != "all"


def _match(value, row_value):
    return value == "all" or value == row_value


def sequential_replay(rows):
    """The replay rules applied one change at a time: what the distributed replay must equal."""
    projects, services, modules, rejects = set(), set(), {}, {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        level, op, p, s, m = r["level"], r["op"], r["project"], r["service"], r["module"]
        inst = r["instances"]
        if level not in KNOWN_OPS or op not in KNOWN_OPS[level]:
            rejects[r["seq"]] = "invalid_op"
            continue
        names = {"project": [p], "service": [p, s], "module": [p, s, m]}[level]
        if op != "delete" and not all(_valid(n) for n in names):
            rejects[r["seq"]] = "invalid_name"
            continue
        if op in ("add_instances", "remove_instances") and not inst:
            rejects[r["seq"]] = "empty_instances"
            continue
        if level == "project":
            if op == "upsert":
                projects.add(p)
            elif op == "update" and p not in projects:
                rejects[r["seq"]] = "missing_row"
            elif op == "delete":
                if p == "all":
                    projects.clear()
                elif p in projects:
                    projects.remove(p)
                else:
                    rejects[r["seq"]] = "missing_row"
        elif level == "service":
            if op == "upsert":
                if p in projects:
                    services.add((p, s))
                else:
                    rejects[r["seq"]] = "missing_parent"
            elif op == "update" and (p, s) not in services:
                rejects[r["seq"]] = "missing_row"
            elif op == "delete":
                services = {k for k in services if not (_match(p, k[0]) and _match(s, k[1]))}
        else:
            key = (p, s, m)
            if op == "upsert":
                if (p, s) in services:
                    modules[key] = list(inst or [])
                else:
                    rejects[r["seq"]] = "missing_parent"
            elif op == "delete":
                modules = {k: v for k, v in modules.items()
                           if not (_match(p, k[0]) and _match(s, k[1]) and _match(m, k[2]))}
            elif key not in modules:
                rejects[r["seq"]] = "missing_row"
            elif op == "update":
                modules[key] = list(inst or [])
            elif op == "add_instances":
                for x in inst:
                    if x not in modules[key]:
                        modules[key].append(x)
            else:
                modules[key] = [x for x in modules[key] if x not in inst]
    catalog = ([("project", p, None, None, None) for p in projects]
               + [("service", p, s, None, None) for p, s in services]
               + [("module", p, s, m, tuple(v)) for (p, s, m), v in modules.items()])
    return catalog, rejects


def check_replay(spark, changes, rows_per_block):
    rows = [r.asDict() for r in changes.collect()]
    want_catalog, want_rejects = sequential_replay(rows)
    replayed = replay_catalog(changes, rows_per_block=rows_per_block)
    got_catalog = [(r.level, r.project, r.service, r.module,
                    None if r.instances is None else tuple(r.instances)) for r in replayed.catalog.collect()]
    assert sorted_rows(got_catalog) == sorted_rows(want_catalog)
    got_rejects = {r.seq: r.reason for r in replayed.rejects.collect()}
    assert got_rejects == want_rejects


def test_replay_equals_sequential_fold_on_landed_log(spark, sf001):
    check_replay(spark, read_table(spark, sf001, "view_changes"), 1_000_000)


def test_replay_equals_sequential_fold_across_many_blocks(spark, sf001):
    check_replay(spark, read_table(spark, sf001, "view_changes"), 7)


def test_replay_equals_sequential_fold_on_odd_rows(spark, data_root):
    check_replay(spark, read_table(spark, f"{data_root}/odd", "view_changes"), 5)


NAMES = st.sampled_from(["p", "q", "all", ""])
CHANGE = st.tuples(
    st.sampled_from(["upsert", "update", "delete", "add_instances", "remove_instances", "rename"]),
    st.sampled_from(["project", "service", "module"]),
    NAMES, NAMES, NAMES,
    st.one_of(st.none(), st.lists(st.sampled_from(["a", "b", "c"]), max_size=4)),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(CHANGE, min_size=1, max_size=25))
def test_replay_equals_sequential_fold_on_generated_logs(spark, log):
    rows = [(i * 3 + 1, op, level, p, s if level != "project" else None, m if level == "module" else None, inst)
            for i, (op, level, p, s, m, inst) in enumerate(log)]
    check_replay(spark, changes_df(spark, rows), 4)


def test_check_parents_splits_changes(spark):
    parents = spark.createDataFrame([("p",)], schemas.PROJECTS)
    changes = changes_df(spark, [(1, "upsert", "service", "p", "s", None, None),
                                 (2, "upsert", "service", "q", "s", None, None)])
    accepted, rejects = cat.check_parents(changes, parents, cat.PROJECT_KEY)
    assert [r.seq for r in accepted.collect()] == [1]
    assert [tuple(r) for r in rejects.collect()] == [(2, "missing_parent")]
