"""A plain-Python statement of the release deployment rules, row by row,
used to check the Spark jobs on small inputs. It reads the same Parquet
tables with pyarrow and works item by item, as a single machine would."""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import os

import pyarrow.parquet as pq

CONNECTIONS = [("conn_reporting_api_admin_old", "reporting-api admin"),
               ("conn_platform_api_admin_old", "platform-api admin")]


def guid(text: str) -> str:
    h = hashlib.md5(text.encode("utf-8")).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def rows(base_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(base_dir, f"{table}.parquet")).to_pylist()


def parse_object(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def decode(payload):
    if payload is None:
        return None
    try:
        raw = base64.b64decode(payload, validate=True)
    except (binascii.Error, ValueError):
        return None
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return None


class Reference:
    def __init__(self, base_dir: str):
        self.files = sorted(rows(base_dir, "deployment_files"), key=lambda r: r["file_id"])
        self.responses = rows(base_dir, "api_responses")
        self.manifests = {f["file_id"]: (f, parse_object(f["body"])) for f in self.files}
        self.manifests = {k: v for k, v in self.manifests.items() if v[1] is not None}

    def pages(self, kind: str, latest: bool = True):
        good = [r for r in self.responses if r["request_kind"] == kind and r["status_code"] == 200
                and parse_object(r["body"]) is not None]
        if latest:
            best = {}
            for r in good:
                k = (r["run_id"], r["page_no"])
                if k not in best or (r["fetched_at"], r["response_id"]) > (
                        best[k]["fetched_at"], best[k]["response_id"]):
                    best[k] = r
            good = list(best.values())
        return good

    def catalog(self, file_id: int) -> list[dict]:
        pages = sorted((p for p in self.pages("items") if p["run_id"] == file_id),
                       key=lambda p: p["page_no"])
        out = []
        for p in pages:
            out.extend(parse_object(p["body"]).get("value") or [])
        return out

    def connection(self, name: str) -> tuple[str, bool]:
        pages = sorted(self.pages("connections", latest=False),
                       key=lambda p: (p["fetched_at"], p["run_id"], p["page_no"]))
        for p in pages:
            for e in parse_object(p["body"]).get("value") or []:
                if e.get("displayName") == name:
                    return e.get("id"), False
        return guid("connection:" + name), True

    def items(self, file_id: int) -> list[dict]:
        return self.manifests[file_id][1].get("items") or []

    def plan(self, file_id: int) -> list[dict]:
        f, m = self.manifests[file_id]
        cat = self.catalog(file_id)
        out = []
        for seq, it in enumerate(self.items(file_id)):
            match = next((e["id"] for e in cat if e.get("displayName") == it.get("displayName")
                          and e.get("type") == it.get("type")
                          and it.get("displayName") is not None and it.get("type") is not None),
                         None)
            out.append({"seq": seq, "org_id": it.get("org_id"),
                        "action": "update" if match else "create",
                        "target_id": match or guid(f"{f['target_workspace_id']}/{it.get('org_id')}")})
        return out

    def crosswalk(self, file_id: int) -> list[tuple[int, str, str]]:
        f, m = self.manifests[file_id]
        conns = m.get("connections") or {}
        pairs = [(-3, m.get("old_workspace"), f["target_workspace_id"])]
        for i, (key, name) in enumerate(CONNECTIONS):
            pairs.append((-2 + i, conns.get(key), self.connection(name)[0]))
        pairs += [(p["seq"], p["org_id"], p["target_id"]) for p in self.plan(file_id)]
        return pairs

    def texts(self, file_id: int) -> dict[int, str]:
        out = {}
        for seq, it in enumerate(self.items(file_id)):
            parts = (it.get("definition") or {}).get("parts") or []
            if parts:
                t = decode(parts[0].get("payload"))
                if t is not None:
                    out[seq] = t
        return out

    def rewritten(self, file_id: int) -> dict[int, str]:
        pairs = self.crosswalk(file_id)
        out = {}
        for seq, text in self.texts(file_id).items():
            for pseq, old, new in pairs:
                if pseq < seq and old:
                    text = text.replace(old, new)
            out[seq] = text
        return out

    def levels(self, file_id: int) -> dict[int, tuple]:
        items = self.items(file_id)
        texts = self.texts(file_id)
        deps = {s: set() for s in range(len(items))}
        for a, t in texts.items():
            for b, it in enumerate(items):
                if a != b and it.get("org_id") and it["org_id"] in t:
                    deps[a].add(b)
        memo: dict[int, object] = {}

        def level(n, stack):
            if n in memo:
                return memo[n]
            if n in stack:
                return None
            stack.add(n)
            vals = [level(d, stack) for d in deps[n]]
            stack.discard(n)
            v = None if any(x is None for x in vals) else (1 + max(vals) if vals else 0)
            memo[n] = v
            return v

        def reaches_self(n):
            seen, todo = set(), list(deps[n])
            while todo:
                x = todo.pop()
                if x == n:
                    return True
                if x not in seen:
                    seen.add(x)
                    todo.extend(deps[x])
            return False

        out = {}
        for n in deps:
            memo.clear()
            out[n] = (level(n, set()), reaches_self(n))
        return out


ACCEPT = __import__("re").compile(
    r"^\s*create\s+table\s+(?:if\s+not\s+exists\s+)?([A-Za-z0-9_]+)(?:[^A-Za-z0-9_.]|$)",
    __import__("re").IGNORECASE | __import__("re").DOTALL)


def accepted(table, sql):
    if table is None or sql is None:
        return False
    m = ACCEPT.match(sql)
    return bool(m) and m.group(1).lower() == table.lower()


def strict_b64(payload):
    if payload is None:
        return None
    try:
        return base64.b64decode(payload, validate=True)
    except (binascii.Error, ValueError):
        return None


def reference_extras(ref: Reference, base_dir: str) -> dict:
    """Expected rows of the remaining release jobs."""
    out = {}
    # first matches and their counts
    match, drift, after = [], [], []
    for f in ref.manifests:
        cat = ref.catalog(f)
        firsts = set()
        for seq, it in enumerate(ref.items(f)):
            hits = [e["id"] for e in cat if e.get("displayName") == it.get("displayName")
                    and e.get("type") == it.get("type") and it.get("displayName") is not None
                    and it.get("type") is not None]
            match.append((f, seq, hits[0] if hits else None, len(hits)))
            if hits:
                firsts.add(hits[0])
        seen = set()
        for e in cat:
            if e["id"] not in seen:
                seen.add(e["id"])
                if e["id"] not in firsts:
                    drift.append((f, e["id"], e.get("displayName"), e.get("type")))
        # catalog after deployment
        plan = ref.plan(f)
        texts = ref.rewritten(f)
        entries = {}
        for e in cat:
            entries.setdefault(e["id"], [e.get("displayName"), e.get("type"), "existing", None, None])
        for p, it in zip(plan, ref.items(f)):
            if p["action"] == "create" and p["target_id"] not in entries:
                entries[p["target_id"]] = [it.get("displayName"), it.get("type"), "created", None, None]
        for p, it in zip(plan, ref.items(f)):
            parts = (it.get("definition") or {}).get("parts") or []
            if parts:
                e = entries[p["target_id"]]
                e[3] = p["seq"]
                e[4] = (base64.b64encode(texts[p["seq"]].encode("utf-8")).decode()
                        if p["seq"] in texts else parts[0].get("payload"))
        after += [(f, i, *v) for i, v in entries.items()]
    out["match"], out["drift"], out["after"] = match, drift, after
    # seeds
    seeds = []
    for f, (row, m) in ref.manifests.items():
        conns = m.get("connections") or {}
        seeds.append((f, -3, "workspace", m.get("old_workspace"), row["target_workspace_id"]))
        for i, (key, name) in enumerate(CONNECTIONS):
            seeds.append((f, -2 + i, key, conns.get(key), ref.connection(name)[0]))
    out["seeds"] = seeds
    # table definitions and provisioning
    defs, prov = [], []
    declared = {}
    order = sorted(ref.manifests.items(), key=lambda kv: (kv[1][0]["landed_at"], kv[0]))
    for f, (row, m) in order:
        for seq, d in enumerate(m.get("table_definitions") or []):
            ok = accepted(d.get("table"), d.get("create_sql"))
            defs.append((f, seq, d.get("table"), d.get("create_sql"), ok))
            ws = row["target_workspace_id"]
            if not ok:
                action = "rejected"
            elif (ws, d["table"].lower()) in declared:
                action = "exists"
            else:
                declared[(ws, d["table"].lower())] = True
                action = "create"
            prov.append((f, seq, ws, d.get("table"), action))
    out["defs"], out["prov"] = defs, prov
    # quarantine
    quar = [(f["file_id"], None, None, "body") for f in ref.files if parse_object(f["body"]) is None]
    for f in ref.manifests:
        for seq, it in enumerate(ref.items(f)):
            for pno, part in enumerate((it.get("definition") or {}).get("parts") or []):
                raw = strict_b64(part.get("payload"))
                if raw is None:
                    quar.append((f, seq, pno, "base64"))
                else:
                    try:
                        raw.decode("utf-8")
                    except UnicodeDecodeError:
                        quar.append((f, seq, pno, "utf8"))
    out["quarantine"] = quar
    # rebinding
    latest = {}
    for f, (row, m) in ref.manifests.items():
        ws = row["target_workspace_id"]
        if ws not in latest or (row["landed_at"], f) > (latest[ws][0]["landed_at"], latest[ws][0]["file_id"]):
            latest[ws] = (row, m)
    rules = {}
    for ws, (row, m) in latest.items():
        lh = [r for r in ref.responses if r["request_kind"] == "lakehouse" and r["status_code"] == 200
              and r["run_id"] == row["file_id"]]
        if not lh:
            continue
        r = max(lh, key=lambda r: (r["fetched_at"], r["response_id"]))
        b = parse_object(r["body"]) or {}
        ep = (b.get("properties") or {}).get("sqlEndpointProperties") or {}
        if ep.get("provisioningStatus") == "Success" and ep.get("connectionString") and ep.get("id"):
            old = m.get("sqlEndPointProperties") or {}
            rules[ws] = (row["file_id"], old.get("connectionString"), old.get("id"),
                         ep["connectionString"], ep["id"])
    out["rules"] = rules
    bindings = []
    for b in rows(base_dir, "model_datasources"):
        rule = rules.get(b["workspace_id"])
        hit = bool(rule and b["model_name"] == "TLM_Overview_SM" and b["datasource_type"] == "Sql"
                   and b["server"] == rule[1] and b["database_name"] == rule[2])
        bindings.append((b["model_id"], b["workspace_id"], b["model_name"], b["datasource_type"],
                         rule[3] if hit else b["server"], rule[4] if hit else b["database_name"], hit))
    out["bindings"] = bindings
    return out
