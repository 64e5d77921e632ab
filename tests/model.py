"""A row-at-a-time Python model of the warehouse rules, used as a test oracle.

It reads the Parquet inputs with pyarrow and applies each rule to one row
at a time, the slow and obvious way, so that the Spark jobs can be compared
with it on small inputs.
"""

from __future__ import annotations

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

NOW = datetime(2025, 1, 1)
LIMITS = {
    "order_id": 50,
    "customer_id": 50,
    "customer_name": 255,
    "customer_tier": 20,
    "status": 20,
    "cdc_operation": 20,
}


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


class Num(str):
    pass


def parse(value: bytes | None):
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text, parse_float=Num, parse_int=Num, parse_constant=Num)
    except Exception:
        return None
    if not isinstance(obj, dict) or "operation" not in obj:
        return None
    return obj


def as_json(v) -> str:
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, Num):
        return str(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, list):
        return "[" + ",".join(as_json(x) for x in v) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + as_json(x) for k, x in v.items()) + "}"


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return str(v)
    return as_json(v)


def falsy(v) -> bool:
    if v is None or v is False:
        return True
    if v is True:
        return False
    if isinstance(v, Num):
        try:
            return float(v) == 0
        except ValueError:
            return False
    return len(v) == 0


NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
TIME = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def money(t: str | None):
    if t is None or not NUMBER.match(t):
        return None
    try:
        d = Decimal(t.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(100000000) else None


def when(t: str | None):
    if t is None or not TIME.match(t):
        return None
    t = t.replace("T", " ")
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in t else "%Y-%m-%d %H:%M:%S"
    try:
        return datetime.strptime(t, fmt)
    except ValueError:
        return None


def fit(t: str | None, n: int):
    if t is None or len(t) <= n:
        return t, True
    if set(t[n:]) == {" "}:
        return t[:n], True
    return t, False


def first_match(customers: list[dict]) -> dict:
    best: dict = {}
    for c in customers:
        k = c["customer_id"]
        if k is None:
            continue
        if k not in best or c["_id"] < best[k]["_id"]:
            best[k] = c
    return best


def capture_ordered(messages: list[dict]) -> list[dict]:
    """Messages of a log with several partitions, numbered by ``seq`` in the order they were captured in."""
    captured = {m["pos"]: when(text((parse(m["value"]) or {}).get("timestamp"))) or datetime.min for m in messages}
    ordered = sorted(messages, key=lambda m: (captured[m["pos"]], m["ts"], m["pos"]))
    return [{**m, "seq": place} for place, m in enumerate(ordered)]


def classify(folder: str, messages: list[dict] | None = None) -> list[dict]:
    """One dict per orders message: seq, outcome and the checked change."""
    lookup = first_match(load(folder, "customer_docs"))
    out = []
    for m in messages or load(folder, "topic_messages"):
        if m["topic"] != "orders-cdc":
            continue
        row = {"seq": m["seq"], "value": m["value"]}
        obj = parse(m["value"])
        if obj is None:
            row["outcome"] = "malformed"
            out.append(row)
            continue
        row["document_id"] = text(obj.get("document_id"))
        row["operation"] = text(obj.get("operation"))
        row["timestamp"] = text(obj.get("timestamp"))
        if obj.get("operation") not in ("insert", "update") or isinstance(obj.get("operation"), Num):
            row["outcome"] = "filtered"
            out.append(row)
            continue
        data = obj.get("data")
        if "data" not in obj or falsy(data):
            row["outcome"] = "empty"
            out.append(row)
            continue
        if not isinstance(data, dict):
            row["outcome"] = "malformed"
            out.append(row)
            continue
        c = {
            "order_id": text(data.get("order_id")),
            "customer_id": text(data.get("customer_id")),
            "amount_text": text(data["amount"]) if "amount" in data else "0.0",
            "status": text(data["status"]) if "status" in data else "unknown",
            "created_text": text(data.get("created_at")),
            "updated_text": text(data.get("updated_at")),
            "cdc_operation": row["operation"],
            "payload_id": text(data.get("_id")),
        }
        match = lookup.get(c["customer_id"])
        c["customer_name"] = match["name"] if match else "Unknown"
        c["customer_tier"] = match["tier"] if match else "Bronze"
        ok = True
        for name, n in LIMITS.items():
            c[name], fits = fit(c[name], n)
            ok = ok and fits
        c["amount"] = money(c["amount_text"])
        c["order_created_at"] = when(c["created_text"])
        c["order_updated_at"] = when(c["updated_text"])
        ok = ok and c["order_id"] is not None and c["customer_id"] is not None
        ok = ok and c["amount_text"] is not None and c["amount"] is not None
        ok = ok and c["status"] is not None
        ok = ok and not (c["created_text"] is not None and c["order_created_at"] is None)
        ok = ok and not (c["updated_text"] is not None and c["order_updated_at"] is None)
        row.update(c)
        row["outcome"] = "applied" if ok else "rejected"
        out.append(row)
    return out


MUTABLE = ["customer_name", "customer_tier", "amount", "status", "order_updated_at", "cdc_operation"]


def compact(applied: list[dict]) -> dict[str, dict]:
    rows: dict[str, dict] = {}
    for c in sorted(applied, key=lambda r: r["seq"]):
        k = c["order_id"]
        if k not in rows:
            rows[k] = {
                "order_id": k,
                "customer_id": c["customer_id"],
                "order_created_at": c["order_created_at"],
                "_first_seq": c["seq"],
                "changes": 0,
            }
        r = rows[k]
        r.update({m: c[m] for m in MUTABLE})
        r["processed_at"] = NOW
        r["_last_seq"] = c["seq"]
        r["changes"] += 1
    return rows


def backfill(folder: str, messages: list[dict] | None = None) -> dict[str, dict]:
    return compact([r for r in classify(folder, messages) if r["outcome"] == "applied"])


def customer_changes(folder: str) -> list[tuple]:
    """(seq, customer_id, name, tier) of each usable change on the customers topic."""
    out = []
    for m in load(folder, "topic_messages"):
        obj = parse(m["value"]) if m["topic"] == "customers-cdc" else None
        if obj is None or obj["operation"] not in ("insert", "update") or not isinstance(obj.get("data"), dict):
            continue
        data = obj["data"]
        name, fits_name = fit(text(data["name"]) if "name" in data else "Unknown", 255)
        tier, fits_tier = fit(text(data["tier"]) if "tier" in data else "Bronze", 20)
        if data.get("customer_id") is not None and fits_name and fits_tier:
            out.append((m["seq"], text(data["customer_id"]), name, tier))
    return sorted(out, key=lambda change: change[0])


# --- capture -----------------------------------------------------------------


def iso_capture(now: datetime) -> str:
    text = now.strftime("%Y-%m-%dT%H:%M:%S")
    return text + (f".{now.microsecond:06d}" if now.microsecond else "")


def ext_member(v):
    """Top-level Extended JSON member as the payload carries it."""
    if isinstance(v, dict) and len(v) == 1 and isinstance(v.get("$oid"), str):
        return v["$oid"]
    if isinstance(v, dict) and len(v) == 1 and isinstance(v.get("$date"), str):
        moment = datetime.fromisoformat(v["$date"].replace("Z", "+00:00")).replace(tzinfo=None)
        text = moment.strftime("%Y-%m-%d %H:%M:%S")
        return text + (f".{moment.microsecond:06d}" if moment.microsecond else "")
    return v


def distinct_events(folder: str) -> dict[int, dict]:
    return {e["seq"]: e for e in load(folder, "change_events")}


def envelope(event: dict, now: datetime = NOW) -> dict:
    """The envelope of one change event, as a parsed JSON object."""
    op = event["operationType"]
    key = event["documentKey"] or {}
    ns = event["ns"] or {}
    env = {
        "operation": op,
        "timestamp": iso_capture(now),
        "document_id": key.get("_id") if key.get("_id") is not None else "",
        "collection": ns.get("coll") if ns.get("coll") is not None else "",
    }
    doc = event["fullDocument"]
    if op in ("insert", "update", "replace"):
        if doc is None:
            env["data"] = {} if op != "update" else None
        else:
            parsed = json.loads(doc, parse_float=Num, parse_int=Num, parse_constant=Num)
            env["data"] = {k: ext_member(v) for k, v in parsed.items()}
    elif op == "delete":
        env["data"] = None
    return env


def topic_of(event: dict):
    coll = (event["ns"] or {}).get("coll")
    return {"orders": "orders-cdc", "customers": "customers-cdc"}.get(coll)
