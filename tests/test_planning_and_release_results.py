"""Release results, capacity planning and shared feeds, against plain statements of the
same rules."""

import base64
import copy
import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from release_reference import CONNECTIONS, Reference, parse_object
from tenantlake.plans.activity import activities
from tenantlake.plans.capacity_planning import capacity_chargeback, forecast_days
from tenantlake.plans.pseudonyms import SHARED_TABLES, publish_pseudonymised_feeds, shared_feeds
from tenantlake.plans.release_results import pack_release_manifests
from tenantlake.session import run_folder
from tenantlake.sources.manifests import manifest_items, valid_manifests


def _packed(ref: Reference, file_id: int) -> dict:
    """What the packed manifest of a file must hold."""
    landed, manifest = copy.deepcopy(ref.manifests[file_id])
    answers = [r for r in ref.responses if r["request_kind"] == "lakehouse" and r["status_code"] == 200 and r["run_id"] == file_id]
    answer = parse_object(max(answers, key=lambda r: (r["fetched_at"], r["response_id"]))["body"]) if answers else None
    end = ((answer or {}).get("properties") or {}).get("sqlEndpointProperties") or {}
    usable = end.get("provisioningStatus") == "Success" and end.get("connectionString") and end.get("id")
    manifest["old_workspace"] = landed["target_workspace_id"]
    manifest["connections"] |= {key: ref.connection(name)[0] for key, name in CONNECTIONS}
    plan, texts = ref.plan(file_id), ref.rewritten(file_id)
    manifest["sqlEndPointProperties"] |= {"connectionString": end["connectionString"] if usable else None, "id": end["id"] if usable else None}
    for seq, item in enumerate(manifest["items"]):
        item["org_id"] = plan[seq]["target_id"]
        if seq in texts:
            item["definition"]["parts"][0]["payload"] = base64.b64encode(texts[seq].encode()).decode()
    return manifest


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_packed_manifests(spark, scale):
    ref = Reference(data_dir(scale))
    latest = {}
    for file_id, (landed, _) in ref.manifests.items():
        latest[landed["target_workspace_id"]] = max(latest.get(landed["target_workspace_id"], (landed["landed_at"], file_id)), (landed["landed_at"], file_id))
    folder = run_folder(spark, "test_packed")
    rows = {(r.workspace_id, r.file_id): r.manifest for r in pack_release_manifests(spark, data_dir(scale), folder).collect()}
    names = lambda m: [(i.get("displayName"), i.get("type")) for i in m["items"]]
    before = {(w, f): names(ref.manifests[f][1]) for w, (_, f) in latest.items()}
    assert {k: json.loads(v) for k, v in rows.items()} == {(w, f): _packed(ref, f) for w, (_, f) in latest.items()}
    # A later deployment reads the written files as it reads any landed manifest.
    landed = spark.read.schema("body string, workspace_id string, file_id long").text(folder).withColumnRenamed("workspace_id", "target_workspace_id")
    items = manifest_items(valid_manifests(landed)).orderBy("file_id", "seq").collect()
    assert {k: [(i.display_name, i.item_type) for i in items if i.file_id == k[1]] for k in before} == before


def test_forecast_beats_repeating_the_last_week(spark):
    daily = activities(spark, data_dir("sf0.01")).where("capacity_id is not null").groupBy("capacity_id", "activity_date").agg(F.count("*").alias("activities"))
    rows = {(r[0], r[1]): r[2] for r in daily.collect()}
    cut = max(day for _, day in rows) - dt.timedelta(14)
    forecast = forecast_days(daily.where(F.col("activity_date") <= F.lit(cut)), "capacity_id", F.lit(cut)).collect()
    keys = {key for key, day in rows if day <= cut}
    assert sorted((r[0], r[1]) for r in forecast) == sorted((k, cut + dt.timedelta(d)) for k in keys for d in range(1, 15))
    error = sum(abs(rows.get((r[0], r[1]), 0) - r[2]) for r in forecast)
    last_week = lambda k, d: rows.get((k, cut + dt.timedelta((d - 1) % 7 - 6)), 0)
    assert error <= sum(abs(rows.get((k, cut + dt.timedelta(d)), 0) - last_week(k, d)) for k in keys for d in range(1, 15))


def test_forecast_of_young_idle_and_regular_keys(spark):
    day = lambda ago: dt.date(2026, 9, 30) - dt.timedelta(ago)
    rows = [("regular", day(ago), 5 if ago % 7 == 2 else 1) for ago in range(70)] + [("young", day(0), 4), ("idle", day(69), 9)]
    found = {}
    for r in forecast_days(spark.createDataFrame(rows, "k string, activity_date date, activities long"), "k", F.lit(day(0))).collect():
        found.setdefault(r.k, {})[(r.activity_date - day(0)).days] = r.expected_activities
    assert found["regular"] == {d: 5.0 if d % 7 == 5 else 1.0 for d in range(1, 15)}
    assert found["young"] == {d: 4.0 if d % 7 == 0 else 0.0 for d in range(1, 15)}
    assert set(found["idle"].values()) == {0.0}


def test_capacity_days_add_up(spark):
    rows = capacity_chargeback(spark, data_dir("sf0.01")).groupBy("capacity_id", "month", "sku").agg(F.sum("capacity_days").alias("days")).collect()
    assert rows and all(abs(r.days - round(r.days)) < 1e-6 and r.days > 0 for r in rows)


def test_shared_feeds_name_nobody_and_follow_the_secret(spark):
    base, folder, database = data_dir("sf0.001"), run_folder(spark, "test_shared"), "shared_" + uuid.uuid4().hex
    first = publish_pseudonymised_feeds(spark, base, "one", folder, database).collect()
    accounts = {r[0] for r in activities(spark, base).select("user_key").distinct().collect() if r[0]}
    for table in SHARED_TABLES:
        rows = spark.table(f"{database}.{table}")
        assert not {"workspace_name", "details"} & set(rows.columns)
        texts = " ".join(r[0] for r in rows.select(F.lower(F.to_json(F.struct("*")))).collect())
        assert not [a for a in accounts if a in texts]
    second = publish_pseudonymised_feeds(spark, base, "two", folder, database).collect()
    counts = lambda rows: sorted((r.table_name, r.row_count) for r in rows)
    assert counts(first) == counts(second) and not {r.pseudonym for r in first} & {r.pseudonym for r in second}
    assert spark.table(f"{database}.activities").count() == shared_feeds(spark, base, "two")["activities"].count()
