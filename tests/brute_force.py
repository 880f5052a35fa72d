"""Plain-Python versions of the operators, written row by row from their
definitions, to check the Spark operators on small tables."""

from __future__ import annotations

import decimal
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

SPACE = " \t\n\r\f\x0b"
NUMBER = re.compile(r"[ \t\n\r\f\x0b]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\x0b]*\Z")
CTX = decimal.Context(prec=400, Emax=10**6, Emin=-(10**6))


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def once_per(rows: list[dict], key: str) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


def quantize(value: Decimal, scale: int, int_digits: int) -> Decimal | None:
    try:
        q = value.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP, context=CTX)
    except decimal.InvalidOperation:
        return None
    return None if abs(q) >= Decimal(10) ** int_digits else q


def number(text: str | None, scale: int, int_digits: int) -> Decimal | None:
    if text is None or not NUMBER.match(text):
        return None
    try:
        value = CTX.create_decimal(text.strip(SPACE))
    except decimal.InvalidOperation:
        return None
    return quantize(value, scale, int_digits)


def negative(text: str | None) -> bool:
    if text is None or not NUMBER.match(text):
        return False
    return CTX.create_decimal(text.strip(SPACE)) < 0


def whole_cents(text: str | None) -> bool:
    if text is None or not NUMBER.match(text):
        return False
    value = CTX.create_decimal(text.strip(SPACE))
    return (value * 100) == (value * 100).to_integral_value(context=CTX)


def label_id(label: str | None) -> int | None:
    if not label:
        return None
    comma = label.find(",")
    if comma < 1:
        return None
    candidate = label[1:comma].strip(SPACE)
    return int(candidate) if re.fullmatch(r"[0-9]{1,18}", candidate) else None


def parse_transactions(forms: list[dict]) -> dict[int, dict]:
    out = {}
    for r in once_per(forms, "seq"):
        out[r["seq"]] = {
            "seq": r["seq"],
            "portfolio_id": r["portfolio_id"],
            "submitted_at": r["submitted_at"],
            "asset_id": label_id(r["asset_label"]),
            "qty": number(r["qty"], 15, 15),
            "total_cost": number(r["total_cost"], 2, 18),
            "accepted": None,
        }
        row = out[r["seq"]]
        row["accepted"] = (
            row["asset_id"] is not None
            and row["qty"] is not None
            and row["total_cost"] is not None
            and not negative(r["qty"])
            and not negative(r["total_cost"])
        )
    return out


def validate_edits(edits: list[dict]) -> dict[int, dict]:
    out = {}
    for r in once_per(edits, "seq"):
        is_delete = r["action"] == "delete"
        qty = None if is_delete else number(r["qty"], 15, 15)
        cost = None if is_delete else number(r["total_cost"], 2, 18)
        if is_delete:
            ok = True
        elif r["action"] == "update":
            ok = (
                qty is not None
                and cost is not None
                and not negative(r["qty"])
                and not negative(r["total_cost"])
                and whole_cents(r["total_cost"])
            )
        else:
            ok = False
        out[r["seq"]] = {**r, "qty": qty, "total_cost": cost, "accepted": ok}
    return out


def _json(body: str):
    try:
        return json.loads(body, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None


def _to_decimal(value) -> Decimal | None:
    if value is None or isinstance(value, (bool, dict, list)):
        return None
    try:
        return quantize(CTX.create_decimal(str(value)), 18, 20)
    except decimal.InvalidOperation:
        return None


def parse_quotes(payloads: list[dict], currency: str = "2790") -> dict[tuple, dict]:
    out = {}
    for r in once_per(payloads, "seq"):
        doc = _json(r["body"])
        data = doc.get("data") if isinstance(doc, dict) else None
        if not isinstance(data, dict):
            continue
        for key, entry in data.items():
            if not re.fullmatch(r"[0-9]{1,18}", key) or not isinstance(entry, dict):
                continue
            quote = entry.get("quote")
            if not isinstance(quote, dict) or currency not in quote:
                continue
            q = quote[currency] if isinstance(quote[currency], dict) else {}
            out[(r["seq"], int(key))] = {
                "seq": r["seq"],
                "observed_at": r["observed_at"],
                "asset_id": int(key),
                "symbol": entry.get("symbol"),
                "name": entry.get("name"),
                "price": _to_decimal(q.get("price")),
                "pct_24h": _to_decimal(q.get("percent_change_24h")),
                "pct_7d": _to_decimal(q.get("percent_change_7d")),
            }
    return out


def parse_asset_info(payloads: list[dict]) -> dict[tuple, dict]:
    out = {}
    for r in once_per(payloads, "seq"):
        doc = _json(r["body"])
        data = doc.get("data") if isinstance(doc, dict) else None
        if not isinstance(data, dict):
            continue
        for key, entry in data.items():
            if not re.fullmatch(r"[0-9]{1,18}", key):
                continue
            logo = entry.get("logo") if isinstance(entry, dict) else None
            out[(r["seq"], int(key))] = {
                "seq": r["seq"],
                "observed_at": r["observed_at"],
                "asset_id": int(key),
                "logo": logo,
            }
    return out


def parse_catalog(payloads: list[dict]) -> dict[tuple, dict]:
    out = {}
    for r in once_per(payloads, "seq"):
        doc = _json(r["body"])
        data = doc.get("data") if isinstance(doc, dict) else None
        if not isinstance(data, list):
            continue
        for pos, entry in enumerate(data):
            entry = entry if isinstance(entry, dict) else {}
            asset = entry.get("id")
            out[(r["seq"], pos + 1)] = {
                "seq": r["seq"],
                "observed_at": r["observed_at"],
                "rank": pos + 1,
                "asset_id": int(asset) if asset is not None else None,
                "symbol": entry.get("symbol"),
                "name": entry.get("name"),
            }
    return out


def newest(rows, key_fn, order_fn) -> dict:
    best = {}
    for r in rows:
        k = key_fn(r)
        if k not in best or order_fn(r) > order_fn(best[k]):
            best[k] = r
    return best


def top_assets(catalog_rows: list[dict], n: int) -> dict[tuple, int]:
    by_seq = defaultdict(list)
    for r in catalog_rows:
        if r["rank"] <= n:
            by_seq[r["seq"]].append(r)
    out = {}
    for seq, rows in by_seq.items():
        rows.sort(key=lambda r: (r["name"] is None, r["name"] or "", r["rank"]))
        for pos, r in enumerate(rows, 1):
            out[(seq, r["rank"])] = pos
    return out


def edit_outcomes(ledger_ids: set[int], validated: dict[int, dict]) -> dict[int, str]:
    first_delete, last_update = {}, {}
    for seq, r in validated.items():
        if not r["accepted"]:
            continue
        if r["action"] == "delete":
            first_delete[r["txn_id"]] = min(seq, first_delete.get(r["txn_id"], seq))
        else:
            last_update[r["txn_id"]] = max(seq, last_update.get(r["txn_id"], seq))
    out = {}
    for seq, r in validated.items():
        t = r["txn_id"]
        if not r["accepted"]:
            out[seq] = "rejected"
        elif t not in ledger_ids:
            out[seq] = "unknown_id"
        elif t in first_delete and first_delete[t] < seq:
            out[seq] = "deleted"
        elif r["action"] == "delete":
            out[seq] = "applied"
        elif t not in first_delete and last_update.get(t) == seq:
            out[seq] = "applied"
        else:
            out[seq] = "superseded"
    return out


def apply_edits(ledger: list[dict], validated: dict[int, dict]) -> dict[int, dict]:
    rows = {r["txn_id"]: dict(r) for r in ledger}
    for seq in sorted(validated):
        r = validated[seq]
        if not r["accepted"] or r["txn_id"] not in rows:
            continue
        if r["action"] == "delete":
            rows[r["txn_id"]]["_deleted"] = True
        elif not rows[r["txn_id"]].get("_deleted"):
            rows[r["txn_id"]]["qty"] = r["qty"]
            rows[r["txn_id"]]["total_cost"] = r["total_cost"]
    return {k: v for k, v in rows.items() if not v.get("_deleted")}
