"""Deploying landed release manifests into target workspaces.

A release manifest lists the items to deploy in order, the old workspace and
connection ids their definitions embed, the old SQL endpoint of the
monitoring model and the tables to provision. Deployment, as a set of
DataFrame jobs over all landed manifests at once:

1. resolve the two service connections (reuse by name, else create);
2. plan each item: update the first catalog entry with the same name and
   type, else create it under a deterministic new id;
3. build the ordered old-to-new id crosswalk (seed pairs, then items);
4. decode each item's first definition part, replace old ids pair by pair
   (an item sees only pairs before it) and re-encode it;
5. derive the catalog after deployment, rebind the model's SQL source to the
   workspace's own endpoint and provision missing tables.

Every relation carries ``file_id`` so that many manifests are handled in one
plan, and item order is the explicit ``seq`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby, islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlake.functions.columns import (decode_base64_strict, decode_payload,
                                         decode_utf8_strict, encode_payload)
from tenantlake.operators.dedup import latest_per_key
from tenantlake.operators.reconcile import (earliest_pair, lookup_first, plan_upserts,
                                            rebind_sources, resolve_names)
from tenantlake.operators.rewrite import applicable_pairs, count_occurrences, rewrite_ids
from tenantlake.operators.graph import dependency_levels
from tenantlake.operators.tables import (ddl_accepted_column, ensure_tables, kept_aside, read_back,
                                         write_partitions)
from tenantlake.plans.curation import publish_regions
from tenantlake.session import run_folder
from tenantlake.sources.manifests import (CONNECTION_LISTING, ITEM_LISTING, LAKEHOUSE,
                                          SEED_CONNECTIONS, flatten_pages, listing_pages,
                                          manifest_items, parse_manifests, valid_manifests)
from tenantlake.sources.scans import parse_json_object
from tenantlake.sources.tables import read_table

DEFAULT_CONNECTIONS = [name for _, name in SEED_CONNECTIONS]
# Creation parameters of the two service connections: name, base URL, audience.
CONNECTION_ENDPOINTS = [
    ("reporting-api admin", "https://reporting.api.example/admin", "https://reporting.api.example"),
    ("platform-api admin", "https://platform.api.example/admin", "https://platform.api.example"),
]
MONITORING_MODELS = ["TLM_Overview_SM"]
#: Workspaces whose tables are created at the same time.
PARALLEL_WORKSPACES = 16


# --- sources ---------------------------------------------------------------

def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "deployment_files")


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_responses")


def _items(spark: SparkSession, base_dir: str) -> DataFrame:
    return manifest_items(valid_manifests(_files(spark, base_dir)))


class Release:
    """The inputs of one deployment run over all landed manifests.

    The manifests are parsed once, spread over all tasks however few files they
    landed in, and stored in the shared folder: every step reads the fields it
    needs from there. Plan and rewritten definitions, which several steps read,
    are stored too. Derived frames are built lazily and memoised."""

    def __init__(self, spark: SparkSession, base_dir: str, latest_only: bool = False):
        """``latest_only`` leaves out all but the last manifest of each workspace."""
        self.spark = spark
        self.base_dir = base_dir
        self.responses = _responses(spark, base_dir)
        parsed = parse_manifests(_files(spark, base_dir).repartition("file_id"))
        self.parsed = kept_aside(latest_manifests(parsed.where("valid")) if latest_only else parsed)
        self.manifests = self.parsed.where("valid").drop("valid")
        self._memo: dict[str, DataFrame] = {}

    def _get(self, key: str, build) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    @property
    def items(self) -> DataFrame:
        return self._get("items", lambda: manifest_items(self.manifests))

    @property
    def catalog(self) -> DataFrame:
        return self._get("catalog", lambda: catalog_entries(self.responses))

    @property
    def connections(self) -> DataFrame:
        return self._get("connections", lambda: resolved_connections(self.spark, self.responses))

    @property
    def plan(self) -> DataFrame:
        """Stored: crosswalk, texts and payloads all read it."""
        return self._get("plan", lambda: kept_aside(plan_upserts(self.items, self.catalog)))

    @property
    def crosswalk(self) -> DataFrame:
        def build() -> DataFrame:
            seeds = manifest_seed_rows(self.manifests, self.connections)
            return (seeds.select("file_id", "seq", "old_id", "new_id")
                    .unionByName(self.plan.select("file_id", "seq", F.col("org_id").alias("old_id"),
                                                  F.col("target_id").alias("new_id")))
                    .checkpoint(eager=True))
        return self._get("crosswalk", build)

    @property
    def rewritten(self) -> DataFrame:
        """Decodable first parts, rewritten: ``file_id, seq, text_out``."""
        return self._get("rewritten", lambda: kept_aside(
            rewrite_ids(first_part_texts(self.plan), self.crosswalk, ["file_id"])
            .select("file_id", "seq", "text_out")))

    @property
    def payload_rows(self) -> DataFrame:
        """Every definition part; part 0 re-encoded after rewriting."""
        def build() -> DataFrame:
            parts = self.plan.select("file_id", "seq",
                                     F.posexplode("definition.parts").alias("part_no", "p"))
            out = self.rewritten.select("file_id", "seq", F.lit(0).alias("part_no"), "text_out")
            return (parts.withColumn("part_no", F.col("part_no").cast("int"))
                    .join(out, ["file_id", "seq", "part_no"], "left")
                    .select("file_id", "seq", "part_no", F.col("p.path").alias("path"),
                            F.when(F.col("text_out").isNotNull(),
                                   encode_payload(F.col("text_out")))
                            .otherwise(F.col("p.payload")).alias("payload")))
        return self._get("payload_rows", build)


def latest_manifests(manifests: DataFrame) -> DataFrame:
    """The last manifest deployed to each workspace."""
    return latest_per_key(manifests, ["target_workspace_id"], [F.col("landed_at").desc(), F.col("file_id").desc()])


def catalog_entries(responses: DataFrame) -> DataFrame:
    """Item listings flattened: ``run_id, workspace_id, page_no, pos,
    item_id, display_name, item_type`` (a refetched page counts once)."""
    return flatten_pages(listing_pages(responses, "items", ITEM_LISTING)).select(
        "run_id", "workspace_id", F.col("page_no").cast("int"), "pos",
        F.col("e.id").alias("item_id"), F.col("e.displayName").alias("display_name"),
        F.col("e.type").alias("item_type"))


def connection_entries(responses: DataFrame, latest_refetch: bool = True) -> DataFrame:
    return flatten_pages(listing_pages(responses, "connections", CONNECTION_LISTING,
                                       latest_refetch)).select(
        "run_id", F.col("page_no").cast("int"), "pos", "fetched_at",
        F.col("e.id").alias("connection_id"), F.col("e.displayName").alias("display_name"))


# --- listings ----------------------------------------------------------------

def flatten_item_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed item-listing page flattened to one row per item."""
    return catalog_entries(_responses(spark, base_dir))


def flatten_connection_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed connection-listing page flattened to one row per
    connection."""
    return connection_entries(_responses(spark, base_dir))


_PAGES_CTE = """
WITH pages AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at DESC, response_id DESC) rn
                 FROM api_responses
                 WHERE request_kind = '{kind}' AND status_code = 200 AND json_valid(body)
                   AND json_type(body) = 'OBJECT') t WHERE rn = 1
), entries AS (
  SELECT p.run_id, p.workspace_id, p.page_no, p.fetched_at, CAST(g.i AS INTEGER) AS pos,
         json_extract(p.body, '$.value[' || g.i || ']') AS e
  FROM pages p, generate_series(0, CAST(coalesce(json_array_length(p.body, '$.value'), 0) AS BIGINT) - 1) AS g(i)
)
"""
FLATTEN_ITEM_LISTINGS_SQL = _PAGES_CTE.format(kind="items") + """
SELECT run_id, workspace_id, page_no, pos, e->>'id' AS item_id, e->>'displayName' AS display_name,
       e->>'type' AS item_type FROM entries
"""
FLATTEN_CONNECTION_LISTINGS_SQL = _PAGES_CTE.format(kind="connections") + """
SELECT run_id, page_no, pos, fetched_at, e->>'id' AS connection_id, e->>'displayName' AS display_name
FROM entries
"""


def resolved_connections(spark: SparkSession, responses: DataFrame,
                         names: Sequence[str] = tuple(DEFAULT_CONNECTIONS)) -> DataFrame:
    """``name, id, created`` for each connection name: the first listed
    connection with that name (listings ordered by fetch time, run, page,
    position), else a new id."""
    names_df = spark.createDataFrame([(n,) for n in names], "name string")
    entries = connection_entries(responses, latest_refetch=False).withColumnRenamed(
        "connection_id", "id")
    return resolve_names(names_df, entries, ["fetched_at", "run_id", "page_no", "pos"])


def resolve_connections(spark: SparkSession, base_dir: str,
                        names: Sequence[str] = tuple(DEFAULT_CONNECTIONS)) -> DataFrame:
    """Id of each named service connection, reused or newly assigned."""
    return resolved_connections(spark, _responses(spark, base_dir), names).select(
        F.col("name").alias("connection_name"), F.col("id").alias("connection_id"), "created")


def render_connection_specs(spark: SparkSession, base_dir: str,
                            endpoints: Sequence[tuple[str, str, str]] = tuple(CONNECTION_ENDPOINTS)
                            ) -> DataFrame:
    """The creation request, as JSON, of each named connection that does not
    exist yet."""
    params = spark.createDataFrame(list(endpoints), "name string, base_url string, audience string")
    created = (resolved_connections(spark, _responses(spark, base_dir), [e[0] for e in endpoints])
               .where("created").join(params, "name"))

    def param(name: str, value: str) -> F.Column:
        return F.struct(F.lit("Text").alias("dataType"), F.lit(name).alias("name"),
                        F.col(value).alias("value"))

    spec = F.struct(
        F.lit("ShareableCloud").alias("connectivityType"),
        F.col("name").alias("displayName"),
        F.struct(F.lit("WebForPipeline").alias("type"),
                 F.lit("WebForPipeline.Contents").alias("creationMethod"),
                 F.array(param("baseUrl", "base_url"), param("audience", "audience"))
                 .alias("parameters")).alias("connectionDetails"),
        F.lit("Organizational").alias("privacyLevel"),
        F.struct(F.lit("None").alias("singleSignOnType"),
                 F.lit("NotEncrypted").alias("connectionEncryption"),
                 F.lit(False).alias("skipTestConnection"),
                 F.struct(F.lit("Anonymous").alias("credentialType")).alias("credentials"))
        .alias("credentialDetails"))
    return created.select(F.col("name").alias("connection_name"), F.to_json(spec).alias("spec"))


# --- manifests -------------------------------------------------------------

def read_deployment_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of every valid manifest, in deployment order."""
    items = _items(spark, base_dir)
    parts = F.col("definition.parts")
    first = F.get(parts, 0)
    return items.select(
        "file_id", "target_workspace_id", "seq", "org_id", "display_name", "item_type",
        F.col("definition").isNotNull().alias("has_definition"),
        F.when(F.col("definition").isNotNull(), F.size(parts)).cast("int").alias("part_count"),
        first["path"].alias("first_path"), first["payload"].alias("first_payload"))


_MANIFESTS_CTE = """
WITH files AS (
  SELECT file_id, target_workspace_id, landed_at, CAST(body AS JSON) AS m FROM deployment_files
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), items AS (
  SELECT f.file_id, f.target_workspace_id, f.landed_at, CAST(g.i AS INTEGER) AS seq,
         json_extract(f.m, '$.items[' || g.i || ']') AS it
  FROM files f, generate_series(0, CAST(coalesce(json_array_length(f.m, '$.items'), 0) AS BIGINT) - 1) AS g(i)
)
"""
READ_DEPLOYMENT_ITEMS_SQL = _MANIFESTS_CTE + """
SELECT file_id, target_workspace_id, seq, it->>'org_id' AS org_id, it->>'displayName' AS display_name,
       it->>'type' AS item_type,
       coalesce(json_type(it, '$.definition') NOT IN ('NULL'), false) AS has_definition,
       CASE WHEN coalesce(json_type(it, '$.definition') NOT IN ('NULL'), false)
            THEN CAST(json_array_length(it, '$.definition.parts') AS INTEGER) END AS part_count,
       json_extract_string(it, '$.definition.parts[0].path') AS first_path,
       json_extract_string(it, '$.definition.parts[0].payload') AS first_payload
FROM items
"""


def duplicate_manifest_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names and types occurring more than once within a manifest."""
    return (_items(spark, base_dir)
            .groupBy("file_id", "display_name", "item_type")
            .agg(F.count(F.lit(1)).cast("int").alias("occurrences"),
                 F.array_sort(F.collect_list("seq")).alias("seqs"))
            .where(F.col("occurrences") >= 2))


DUPLICATE_MANIFEST_ITEMS_SQL = _MANIFESTS_CTE + """
SELECT file_id, it->>'displayName' AS display_name, it->>'type' AS item_type,
       CAST(count(*) AS INTEGER) AS occurrences, list_sort(list(seq)) AS seqs
FROM items GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def manifest_table_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table definitions of each manifest, flagged when their DDL creates
    exactly the declared table."""
    defs = valid_manifests(_files(spark, base_dir)).select(
        "file_id", F.posexplode("m.table_definitions").alias("seq", "d"))
    return defs.select("file_id", F.col("seq").cast("int"),
                       F.col("d.table").alias("table_name"), F.col("d.create_sql").alias("create_sql"),
                       ).withColumn("accepted", ddl_accepted_column("table_name", "create_sql"))


def manifest_seed_rows(manifests: DataFrame, connections: DataFrame) -> DataFrame:
    """The three pairs known before any item: ``file_id, seq, seed, old_id,
    new_id`` with seq -3 (workspace), -2 and -1 (connections)."""
    seeds = [("workspace", -3, F.col("m.old_workspace"), F.col("target_workspace_id"), None)]
    for i, (key, name) in enumerate(SEED_CONNECTIONS):
        seeds.append((key, -2 + i, F.col("m.connections")[key], None, name))
    rows = manifests.select("file_id", F.explode(F.array(*[
        F.struct(F.lit(seed).alias("seed"), F.lit(seq).alias("seq"), old.alias("old_id"),
                 (new if new is not None else F.lit(None).cast("string")).alias("new_ws"),
                 F.lit(name).cast("string").alias("conn_name"))
        for seed, seq, old, new, name in seeds])).alias("s")).select("file_id", "s.*")
    conns = connections.select(F.col("name").alias("conn_name"), F.col("id").alias("conn_id"))
    return (rows.join(F.broadcast(conns), "conn_name", "left")
            .select("file_id", F.col("seq").cast("int"), "seed", "old_id",
                    F.coalesce("new_ws", "conn_id").alias("new_id")))


def manifest_seed_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per manifest, the workspace and connection pairs known up front."""
    conns = resolved_connections(spark, _responses(spark, base_dir))
    return manifest_seed_rows(valid_manifests(_files(spark, base_dir)), conns)


# --- planning --------------------------------------------------------------

def match_existing_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each manifest item with the first catalog entry of equal name and
    type, and the number of such entries."""
    items = _items(spark, base_dir)
    catalog = catalog_entries(_responses(spark, base_dir)).select(
        F.col("run_id").alias("c_run"), F.col("display_name").alias("c_name"),
        F.col("item_type").alias("c_type"), "item_id", "page_no", "pos")
    matched = lookup_first(items, catalog, [("file_id", "c_run"), ("display_name", "c_name"),
                                            ("item_type", "c_type")], "item_id",
                           ["page_no", "pos"])
    return matched.select("file_id", "seq", F.col("first_id").alias("matched_id"),
                          "match_count")


def plan_item_upserts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create or update per item, and the id it has after deployment."""
    plan = plan_upserts(_items(spark, base_dir), catalog_entries(_responses(spark, base_dir)))
    return plan.select("file_id", "seq", "org_id", "display_name", "item_type", "action",
                       "target_id")


def build_id_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each manifest's ordered old-to-new id crosswalk: seed pairs, then one
    pair per item in deployment order, duplicates kept."""
    return Release(spark, base_dir).crosswalk


def mapped_items_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items whose source id already has a crosswalk pair before their turn."""
    release = Release(spark, base_dir)
    items = release.items
    firsts = earliest_pair(release.crosswalk, ["file_id"]).withColumnRenamed("old_id", "org_id")
    return (items.join(firsts, ["file_id", "org_id"], "left")
            .select("file_id", "seq", "org_id",
                    F.coalesce(F.col("first_seq") < F.col("seq"), F.lit(False))
                    .alias("already_mapped")))


def catalog_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog entries no manifest item will create or update."""
    items = _items(spark, base_dir)
    catalog = catalog_entries(_responses(spark, base_dir))
    entries = catalog.join(items.select(F.col("file_id").alias("run_id")).distinct(), "run_id",
                           "left_semi")
    matched = plan_upserts(items, catalog).where(F.col("action") == "update").select(
        F.col("file_id").alias("run_id"), F.col("target_id").alias("item_id")).distinct()
    per_id = (entries.groupBy("run_id", "item_id")
              .agg(F.min_by(F.struct("display_name", "item_type"),
                            F.struct("page_no", "pos")).alias("f")))
    return (per_id.join(matched, ["run_id", "item_id"], "left_anti")
            .select(F.col("run_id").alias("file_id"), "item_id",
                    F.col("f.display_name").alias("display_name"),
                    F.col("f.item_type").alias("item_type")))


# --- definitions -------------------------------------------------------------

def first_part_texts(items: DataFrame) -> DataFrame:
    """Items whose first definition part decodes (standard base64, then
    UTF-8): ``file_id, seq, org_id, path, payload, text``."""
    first = F.get(F.col("definition.parts"), 0)
    return (items.select("file_id", "seq", "org_id", first["path"].alias("path"),
                         first["payload"].alias("payload"))
            .withColumn("text", decode_payload("payload"))
            .where(F.col("text").isNotNull()))


def rewrite_definition_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded first definition parts with old ids replaced in crosswalk
    order, each item seeing only pairs before it."""
    return Release(spark, base_dir).rewritten.select("file_id", "seq", "text_out")


def rewrite_item_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every definition part, the first one re-encoded after id replacement;
    other parts and undecodable first parts pass unchanged."""
    return Release(spark, base_dir).payload_rows


def unresolved_id_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Old ids still present in rewritten definitions, with their counts."""
    release = Release(spark, base_dir)
    texts = release.rewritten.select("file_id", "seq", "text_out")
    olds = release.crosswalk.select("file_id", "seq", "old_id", F.col("old_id").alias("new_id"))
    cands = applicable_pairs(texts, olds, ["file_id"], text="text_out", earlier_only=False,
                             cascade=False)
    return (cands.select("file_id", "seq", "old_id").distinct()
            .join(texts, ["file_id", "seq"])
            .withColumn("occurrences", count_occurrences(F.col("text_out"), F.col("old_id")))
            .where(F.col("occurrences") > 0)
            .select("file_id", "seq", "old_id", "occurrences"))


def item_dependency_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dependency level of each manifest item from the ids its definition
    references (0: references no item of the file)."""
    items = Release(spark, base_dir).items
    texts = first_part_texts(items)
    ids = items.select("file_id", "seq", F.col("org_id").alias("old_id"),
                       F.col("org_id").alias("new_id"))
    refs = applicable_pairs(texts, ids, ["file_id"], earlier_only=False, cascade=False)
    edges = (refs.where(F.col("p_seq") != F.col("seq"))
             .join(texts.select("file_id", "seq", "text"), ["file_id", "seq"])
             .where(F.col("text").contains(F.col("old_id")))
             .select("file_id", F.col("seq").alias("src"), F.col("p_seq").alias("dst")))
    levels = dependency_levels(items.select("file_id", F.col("seq").alias("node")), edges,
                               "node", ["file_id"])
    return (items.select("file_id", "seq", "org_id")
            .join(levels.withColumnRenamed("node", "seq"), ["file_id", "seq"])
            .select("file_id", "seq", "org_id", "level", "in_cycle"))


def payload_decode_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifests that do not parse and definition parts that are not
    base64-encoded UTF-8, with the reason."""
    return undecodable_payloads(parse_manifests(_files(spark, base_dir)))


def undecodable_payloads(parsed: DataFrame) -> DataFrame:
    """``file_id, seq, part_no, reason`` of what :func:`payload_decode_quarantine`
    reports, from manifests that are parsed already."""
    bad_files = parsed.where(~F.col("valid")).select(
        "file_id", F.lit(None).cast("int").alias("seq"), F.lit(None).cast("int").alias("part_no"),
        F.lit("body").alias("reason"))
    parts = (manifest_items(parsed.where("valid"))
             .select("file_id", "seq", F.posexplode("definition.parts").alias("part_no", "p")))
    raw = decode_base64_strict(F.col("p.payload"))
    reason = F.when(raw.isNull(), "base64").when(decode_utf8_strict(raw).isNull(), "utf8")
    bad_parts = (parts.withColumn("reason", reason).where(F.col("reason").isNotNull())
                 .select("file_id", "seq", F.col("part_no").cast("int"), "reason"))
    return bad_files.unionByName(bad_parts)


# --- the catalog after deployment ---------------------------------------------

def catalog_after(release: Release) -> DataFrame:
    """Each file's catalog after deployment: existing entries plus created
    items; the definition of an entry is replaced by the last item (largest
    seq) targeting it that has definition parts. Nothing is deleted."""
    plan = release.plan
    files = plan.select("file_id").distinct()
    existing = (release.catalog
                .join(files.withColumnRenamed("file_id", "run_id"), "run_id", "left_semi")
                .groupBy(F.col("run_id").alias("file_id"), "item_id")
                .agg(F.min_by(F.struct("display_name", "item_type"), F.struct("page_no", "pos"))
                     .alias("f"))
                .select("file_id", "item_id", "f.display_name", "f.item_type",
                        F.lit("existing").alias("origin")))
    created = (plan.where(F.col("action") == "create")
               .groupBy("file_id", F.col("target_id").alias("item_id"))
               .agg(F.min_by(F.struct("display_name", "item_type"), "seq").alias("f"))
               .select("file_id", "item_id", "f.display_name", "f.item_type",
                       F.lit("created").alias("origin")))
    payloads = release.payload_rows.where(F.col("part_no") == 0).select("file_id", "seq",
                                                                        "payload")
    updates = (plan.where(F.size(F.col("definition.parts")) > 0)
               .groupBy("file_id", F.col("target_id").alias("item_id"))
               .agg(F.max("seq").alias("updated_by_seq")))
    updates = (updates.join(payloads.withColumnRenamed("seq", "updated_by_seq"),
                            ["file_id", "updated_by_seq"], "left")
               .select("file_id", "item_id", F.col("updated_by_seq").cast("int"), "payload"))
    return (existing.unionByName(created)
            .join(updates, ["file_id", "item_id"], "left")
            .select("file_id", "item_id", "display_name", "item_type", "origin",
                    "updated_by_seq", "payload"))


def apply_item_upserts(spark: SparkSession, base_dir: str, output: str | None = None,
                       release: Release | None = None) -> DataFrame:
    """Write each target workspace's catalog after deployment to a new
    location and read it back."""
    release = release or Release(spark, base_dir)
    path = output or f"{run_folder(spark, 'catalog')}/catalog"
    result = catalog_after(release)
    write_partitions(result, path, ["file_id"])
    return read_back(spark, path, result.schema)


# --- endpoints, rebinding, tables ----------------------------------------------

def lakehouse_endpoints(responses: DataFrame) -> DataFrame:
    """Per run (release file) its latest good lakehouse response and, when
    provisioning succeeded, the new SQL endpoint: ``run_id, new_server,
    new_database`` (NULL when not usable)."""
    latest = latest_per_key(
        responses.where((F.col("request_kind") == "lakehouse") & (F.col("status_code") == 200)),
        ["run_id"], [F.col("fetched_at").desc(), F.col("response_id").desc()])
    b = parse_json_object(F.col("body"), LAKEHOUSE)
    ep = b["properties"]["sqlEndpointProperties"]
    usable = (b.isNotNull() & (ep["provisioningStatus"] == "Success")
              & ep["connectionString"].isNotNull() & ep["id"].isNotNull())
    return latest.select("run_id", F.when(usable, ep["connectionString"]).alias("new_server"),
                         F.when(usable, ep["id"]).alias("new_database"))


def latest_release_rules(spark: SparkSession, base_dir: str, release: Release | None = None) -> DataFrame:
    """Per target workspace, from its latest valid manifest: the old SQL
    endpoint and the new one, when usable. ``workspace_id, file_id,
    old_server, old_database, new_server, new_database``."""
    # Only the endpoint is carried on, not the items with their payloads.
    manifests = release.manifests if release else valid_manifests(_files(spark, base_dir))
    endpoints = manifests.select(
        F.col("target_workspace_id").alias("workspace_id"), "file_id", "landed_at",
        F.col("m.sqlEndPointProperties.connectionString").alias("old_server"),
        F.col("m.sqlEndPointProperties.id").alias("old_database"))
    rules = latest_per_key(endpoints, ["workspace_id"],
                           [F.col("landed_at").desc(), F.col("file_id").desc()]).drop("landed_at")
    eps = lakehouse_endpoints(_responses(spark, base_dir))
    return (rules.join(eps, rules["file_id"] == eps["run_id"], "left").drop("run_id")
            .where(F.col("new_server").isNotNull()))


def rebind_model_sources(spark: SparkSession, base_dir: str,
                         models: Sequence[str] = tuple(MONITORING_MODELS),
                         output: str | None = None, release: Release | None = None) -> DataFrame:
    """Data source bindings with the monitoring model's SQL source pointed at
    each workspace's own lakehouse endpoint; written, then read back."""
    bindings = read_table(spark, base_dir, "model_datasources").select(
        "model_id", "workspace_id", "model_name", "datasource_type", "server", "database_name")
    rules = latest_release_rules(spark, base_dir, release).drop("file_id")
    result = rebind_sources(bindings, rules, models).select(
        "model_id", "workspace_id", "model_name", "datasource_type", "server", "database_name",
        "rebound")
    path = output or f"{run_folder(spark, 'rebind')}/bindings"
    result.write.mode("overwrite").parquet(path)
    return read_back(spark, path, result.schema)


def render_rebind_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target workspace, the JSON request rebinding the model's SQL
    source from the release's old endpoint to the new one."""
    rules = latest_release_rules(spark, base_dir)

    def details(server: str, database: str) -> F.Column:
        return F.struct(F.col(server).alias("server"), F.col(database).alias("database"))

    request = F.struct(F.array(F.struct(
        F.struct(F.lit("Sql").alias("datasourceType"),
                 details("old_server", "old_database").alias("connectionDetails"))
        .alias("datasourceSelector"),
        details("new_server", "new_database").alias("connectionDetails"))).alias("updateDetails"))
    return rules.select("workspace_id", "file_id",
                        F.to_json(request, {"ignoreNullFields": "false"}).alias("request"))


def extract_sql_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL endpoint fields of landed lakehouse responses that carry them."""
    resp = _responses(spark, base_dir).where(
        (F.col("request_kind") == "lakehouse") & (F.col("status_code") == 200))
    b = parse_json_object(F.col("body"), LAKEHOUSE)
    ep = b["properties"]["sqlEndpointProperties"]
    return (resp.select("response_id", "run_id", "workspace_id", b.alias("b"))
            .where(F.col("b").isNotNull()
                   & F.col("b.properties.sqlEndpointProperties.connectionString").isNotNull()
                   & F.col("b.properties.sqlEndpointProperties.id").isNotNull())
            .select("response_id", "run_id", "workspace_id", F.col("b.id").alias("lakehouse_id"),
                    F.col("b.properties.sqlEndpointProperties.connectionString")
                    .alias("connection_string"),
                    F.col("b.properties.sqlEndpointProperties.id").alias("endpoint_id"),
                    F.col("b.properties.sqlEndpointProperties.provisioningStatus")
                    .alias("provisioning_status")))


EXTRACT_SQL_ENDPOINTS_SQL = """
SELECT response_id, run_id, workspace_id, json_extract_string(body, '$.id') AS lakehouse_id,
       json_extract_string(body, '$.properties.sqlEndpointProperties.connectionString') AS connection_string,
       json_extract_string(body, '$.properties.sqlEndpointProperties.id') AS endpoint_id,
       json_extract_string(body, '$.properties.sqlEndpointProperties.provisioningStatus') AS provisioning_status
FROM api_responses
WHERE request_kind = 'lakehouse' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_extract_string(body, '$.properties.sqlEndpointProperties.connectionString') IS NOT NULL
  AND json_extract_string(body, '$.properties.sqlEndpointProperties.id') IS NOT NULL
"""


def table_provisioning_plan(spark: SparkSession, base_dir: str, release: Release | None = None) -> DataFrame:
    """Per table definition: create (first accepted declaration of the name
    in its workspace, files in landing order), exists (declared before) or
    rejected (DDL not a CREATE TABLE of the declared name)."""
    manifests = release.manifests if release else valid_manifests(_files(spark, base_dir))
    defs = (manifests.select("file_id", "landed_at", "target_workspace_id",
                             F.posexplode("m.table_definitions").alias("seq", "d"))
            .select("file_id", "landed_at", F.col("target_workspace_id").alias("workspace_id"),
                    F.col("seq").cast("int"), F.col("d.table").alias("table_name"),
                    F.col("d.create_sql").alias("create_sql"))
            .withColumn("accepted", ddl_accepted_column("table_name", "create_sql")))
    w = Window.partitionBy("workspace_id", F.lower("table_name"), "accepted").orderBy(
        "landed_at", "file_id", "seq")
    return defs.withColumn("action", F.when(~F.col("accepted"), "rejected")
                           .when(F.row_number().over(w) == 1, "create").otherwise("exists"))


def provision_lakehouse_tables(spark: SparkSession, base_dir: str,
                               location: str | None = None, release: Release | None = None) -> DataFrame:
    """Create the declared tables of each target workspace's lakehouse when
    missing; existing tables keep schema and rows, and a rerun creates
    nothing. Each workspace gets its own database under ``location``.

    The accepted CREATE statements are streamed to the driver, which must run
    them, for several workspaces at a time; the rows of the tables are never touched."""
    plan = table_provisioning_plan(spark, base_dir, release)
    root = location or run_folder(spark, "lakehouses")
    database = F.concat(F.lit("lakehouse_"), F.translate("workspace_id", "-", "_")).alias("database")
    # Names of databases ignore case: those that differ in nothing else are one group.
    todo = (plan.where(F.col("action") == "create").select(database, "table_name", "create_sql")
            .orderBy(F.lower("database"), "database"))
    groups = (list(rows) for _, rows in groupby(todo.toLocalIterator(), lambda r: r.database.lower()))

    def create(rows: list) -> None:
        name = rows[0].database
        ensure_tables(spark, [(r.table_name, r.create_sql) for r in rows], name, f"{root}/{name}")

    with ThreadPoolExecutor(PARALLEL_WORKSPACES) as pool:
        while some := list(islice(groups, 8 * PARALLEL_WORKSPACES)):
            list(pool.map(create, some))
    return plan.select("file_id", "seq", "workspace_id", "table_name", "action")


# --- one release run -----------------------------------------------------------

def deploy_release(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Deploy every landed manifest: plan items, remap ids in their
    definitions and record the crosswalk, the quarantine and the catalog
    after deployment under ``output``; then rebind model sources, provision
    tables and publish the region dimension. Returns one row per item.

    Ids of created items and connections are derived from names and ids, so
    a rerun of a file gives the same rows."""
    out = output or run_folder(spark, "release")
    release = Release(spark, base_dir)
    write_partitions(undecodable_payloads(release.parsed), f"{out}/quarantine", ["reason"])
    write_partitions(release.crosswalk, f"{out}/crosswalk", ["file_id"])
    write_partitions(release.connections, f"{out}/connections", ["created"])
    # creation requests for the connections that did not exist yet
    (render_connection_specs(spark, base_dir).write.mode("overwrite")
     .parquet(f"{out}/connection_specs"))
    first = (release.payload_rows.where(F.col("part_no") == 0)
             .join(release.rewritten.select("file_id", "seq"), ["file_id", "seq"], "left_semi")
             .select("file_id", "seq", "payload"))
    items = (release.plan.join(first, ["file_id", "seq"], "left")
             .select("file_id", "seq", "org_id", "display_name", "item_type", "action",
                     "target_id", "payload"))
    write_partitions(items, f"{out}/items", ["file_id"])
    apply_item_upserts(spark, base_dir, f"{out}/catalog", release)
    rebind_model_sources(spark, base_dir, output=f"{out}/bindings", release=release)
    provision_lakehouse_tables(spark, base_dir, f"{out}/lakehouses", release)
    publish_regions(spark, read_table(spark, base_dir, "region_sites"), f"{out}/regions",
                    "release_" + out.rstrip("/").rsplit("/", 1)[-1])
    return read_back(spark, f"{out}/items", items.schema)


def release_upgrade_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each release adds, changes, leaves behind or leaves alone, against
    the release deployed to the same workspace before it.

    Items are told apart by name and type. An item without definition leaves the
    deployed one alone, so it counts as unchanged."""
    files = valid_manifests(_files(spark, base_dir))
    order = Window.partitionBy("target_workspace_id").orderBy("landed_at", "file_id")
    chain = files.select("file_id", "target_workspace_id", "landed_at").select(
        "file_id", F.lag("file_id").over(order).alias("before"), F.lead("file_id").over(order).alias("after"))
    parts = F.transform("definition.parts", lambda p: F.struct(p["path"], p["payload"]))
    # The digest stands for the definition, so payloads are not shuffled.
    items = (manifest_items(files).select("file_id", "display_name", "item_type", "seq",
                                          F.when(F.size("definition.parts") > 0, F.sha2(F.to_json(parts), 256)).alias("digest"))
             .groupBy("file_id", "display_name", "item_type").agg(F.expr("max_by(digest, seq) filter (where digest is not null)").alias("digest"))
             .join(chain, "file_id"))
    side = lambda file, previous, new: items.where(f"{file} is not null and {previous} is not null").select(
        F.col(file).alias("file_id"), F.col(previous).alias("previous_file_id"), "display_name", "item_type", F.lit(new).alias("new"), "digest")
    both = side("file_id", "before", True).union(side("after", "file_id", False))
    now, then = F.max(F.when(F.col("new"), F.col("digest"))), F.max(F.when(~F.col("new"), F.col("digest")))
    change = (F.when(~F.max(~F.col("new")), "added").when(~F.max("new"), "removed")
              .when(now.isNotNull() & ~now.eqNullSafe(then), "changed").otherwise("unchanged"))
    return both.groupBy("file_id", "previous_file_id", "display_name", "item_type").agg(change.alias("change"))
