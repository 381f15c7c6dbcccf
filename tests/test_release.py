"""Release deployment jobs against a plain-Python statement of the rules
(json, base64 and str.replace, item by item)."""

import pytest

from oracle import data_dir
from release_reference import Reference, parse_object, rows
from tenantlake.plans import deployment as D


def _same(got, exp):
    assert sorted(got, key=repr) == sorted(exp, key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    base = data_dir(request.param)
    return base, Reference(base)


def test_plan(spark, case):
    base, ref = case
    _same([(r.file_id, r.seq, r.action, r.target_id) for r in D.plan_item_upserts(spark, base).collect()],
          [(f, p["seq"], p["action"], p["target_id"]) for f in ref.manifests for p in ref.plan(f)])


def test_crosswalk(spark, case):
    base, ref = case
    _same([(r.file_id, r.seq, r.old_id, r.new_id) for r in D.build_id_crosswalk(spark, base).collect()],
          [(f, s, o, n) for f in ref.manifests for (s, o, n) in ref.crosswalk(f)])


def test_rewritten_texts_and_payloads(spark, case):
    base, ref = case
    _same([(r.file_id, r.seq, r.text_out) for r in D.rewrite_definition_ids(spark, base).collect()],
          [(f, s, t) for f in ref.manifests for s, t in ref.rewritten(f).items()])
    import base64
    out = {(r.file_id, r.seq): r.payload for r in D.rewrite_item_payloads(spark, base).collect()
           if r.part_no == 0}
    for f in ref.manifests:
        for s, t in ref.rewritten(f).items():
            assert base64.b64decode(out[(f, s)], validate=True).decode("utf-8") == t


def test_dependency_levels(spark, case):
    base, ref = case
    _same([(r.file_id, r.seq, r.level, r.in_cycle) for r in D.item_dependency_levels(spark, base).collect()],
          [(f, s, lv, c) for f in ref.manifests for s, (lv, c) in ref.levels(f).items()])


def test_unresolved_references(spark, case):
    base, ref = case
    exp = []
    for f in ref.manifests:
        olds = {o for _, o, _ in ref.crosswalk(f) if o}
        for s, t in ref.rewritten(f).items():
            exp += [(f, s, o, t.count(o)) for o in olds if t.count(o)]
    _same([(r.file_id, r.seq, r.old_id, r.occurrences)
           for r in D.unresolved_id_references(spark, base).collect()], exp)


def test_mapped_items(spark, case):
    base, ref = case
    exp = []
    for f in ref.manifests:
        pairs = ref.crosswalk(f)
        exp += [(f, p["seq"], any(o == p["org_id"] and s < p["seq"] for s, o, _ in pairs))
                for p in ref.plan(f)]
    _same([(r.file_id, r.seq, r.already_mapped) for r in D.mapped_items_filter(spark, base).collect()],
          exp)


def test_connections(spark, case):
    base, ref = case
    _same([(r.connection_name, r.connection_id, r.created)
           for r in D.resolve_connections(spark, base).collect()],
          [(n, *ref.connection(n)) for n in ("reporting-api admin", "platform-api admin")])


def test_replanning_after_deployment_creates_nothing(spark, case):
    base, ref = case
    catalog = D.apply_item_upserts(spark, base)
    from tenantlake.operators.reconcile import plan_upserts
    from pyspark.sql import functions as F
    release = D.Release(spark, base)
    after = catalog.select(F.col("file_id").alias("run_id"), "item_id", "display_name", "item_type",
                           F.lit(0).alias("page_no"), F.lit(0).alias("pos"))
    replanned = plan_upserts(release.items, after)
    assert replanned.where(F.col("action") == "create").count() == 0


@pytest.fixture(scope="module")
def extras(case):
    from release_reference import reference_extras
    base, ref = case
    return reference_extras(ref, base)


def test_matches_and_drift(spark, case, extras):
    base, _ = case
    _same([tuple(r) for r in D.match_existing_items(spark, base).collect()], extras["match"])
    _same([tuple(r) for r in D.catalog_drift(spark, base).collect()], extras["drift"])


def test_catalog_after_deployment(spark, case, extras):
    base, _ = case
    _same([tuple(r) for r in D.apply_item_upserts(spark, base).collect()], extras["after"])


def test_seed_pairs_and_table_definitions(spark, case, extras):
    base, _ = case
    _same([tuple(r) for r in D.manifest_seed_pairs(spark, base).collect()], extras["seeds"])
    _same([tuple(r) for r in D.manifest_table_definitions(spark, base).collect()], extras["defs"])
    _same([tuple(r) for r in D.provision_lakehouse_tables(spark, base).collect()], extras["prov"])


def test_decode_quarantine(spark, case, extras):
    base, _ = case
    _same([tuple(r) for r in D.payload_decode_quarantine(spark, base).collect()],
          extras["quarantine"])


def test_rebinding(spark, case, extras):
    import json
    base, _ = case
    _same([tuple(r) for r in D.rebind_model_sources(spark, base).collect()], extras["bindings"])
    got = {r.workspace_id: (r.file_id, json.loads(r.request))
           for r in D.render_rebind_requests(spark, base).collect()}
    exp = {ws: (f, {"updateDetails": [{
        "datasourceSelector": {"datasourceType": "Sql",
                               "connectionDetails": {"server": os_, "database": od}},
        "connectionDetails": {"server": ns, "database": nd}}]})
        for ws, (f, os_, od, ns, nd) in extras["rules"].items()}
    assert got == exp


def test_deploy_release_items(spark, case):
    base, ref = case
    rows = D.deploy_release(spark, base).collect()
    import base64 as b64
    exp = []
    for f in ref.manifests:
        texts = ref.rewritten(f)
        for p, it in zip(ref.plan(f), ref.items(f)):
            payload = (b64.b64encode(texts[p["seq"]].encode()).decode() if p["seq"] in texts else None)
            exp.append((f, p["seq"], p["org_id"], it.get("displayName"), it.get("type"), p["action"],
                        p["target_id"], payload))
    _same([tuple(r) for r in rows], exp)


def _upgrades(base):
    """``release_upgrade_diff`` over the landed files in plain Python."""
    chains, found = {}, set()
    for f in sorted(rows(base, "deployment_files"), key=lambda r: (r["landed_at"], r["file_id"])):
        if (body := parse_object(f["body"])) is not None:
            items = {}
            for i in body.get("items") or []:
                parts = [(p.get("path"), p.get("payload")) for p in (i.get("definition") or {}).get("parts") or []]
                key = i.get("displayName"), i.get("type")
                items[key] = parts or items.get(key)
            chains.setdefault(f["target_workspace_id"], []).append((f["file_id"], items))
    for files in chains.values():
        for (before, old), (file, new) in zip(files, files[1:]):
            for key in old.keys() | new.keys():
                change = ("removed" if key not in new else "added" if key not in old
                          else "changed" if new[key] and new[key] != old[key] else "unchanged")
                found.add((file, before, *key, change))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_release_upgrade_diff(spark, scale):
    got = [tuple(r) for r in D.release_upgrade_diff(spark, data_dir(scale)).collect()]
    assert len(got) == len(set(got)) and set(got) == _upgrades(data_dir(scale))


def test_a_deployment_parses_its_manifests_once(spark, monkeypatch):
    from tenantlake.sources import manifests
    parsed, parse = [], manifests.parse_json_object
    monkeypatch.setattr(manifests, "parse_json_object", lambda text, schema: parsed.append(schema) or parse(text, schema))
    assert D.deploy_release(spark, data_dir("sf0.01")).count() > 0
    assert parsed.count(manifests.MANIFEST_SCHEMA) == 1
