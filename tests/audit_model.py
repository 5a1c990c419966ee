"""A plain-Python model of the raw-record audit, used to check the Spark rules line by line."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

DATE_FIELDS = ("lastLogin", "createDate", "dateScanned", "finishedDate", "modifyDate", "pointsAwardedDate", "purchaseDate")
REQUIRED = {
    "receipts": ("createDate", "dateScanned", "finishedDate", "modifyDate", "pointsAwardedDate", "purchaseDate"),
    "users": ("lastLogin",),
}
MEASURES = ("count", "amount", "price", "quantity")
NUMERIC = re.compile(r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))\s*$")
MIN_MS, MAX_MS = -62135596800000, 253402300799999


def _reject(_):
    raise ValueError("non-standard constant")


def parse(line: str):
    """(valid, value) by the strict rule: exactly one JSON value, no NaN / Infinity."""
    try:
        return True, json.loads(line, parse_constant=_reject)
    except (ValueError, RecursionError):
        return False, None


def entity(path: str) -> str:
    name = path.rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[0] if "." in name else name


def is_number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def negative_of(x):
    if is_number(x):
        return float(x) if x < 0 else None
    if isinstance(x, str) and NUMERIC.match(x):
        t = x.strip().lower().lstrip("+")
        if t in ("-inf", "-infinity"):
            return -math.inf
        try:
            n = float(t)
        except ValueError:
            return None
        return n if n < 0 else None
    return None


def members(value, *steps):
    """Every scalar object member below a value, with its path from the root."""
    pairs = value.items() if isinstance(value, dict) else enumerate(value)
    for step, inner in pairs:
        way = (*steps, step)
        if isinstance(inner, (dict, list)):
            yield from members(inner, *way)
        elif isinstance(step, str):
            yield "".join(f"[{s}]" if isinstance(s, int) else f".{s}" for s in way)[1:], inner


def negatives(doc):
    found = ((path, negative_of(value)) for path, value in members(doc))
    return [(path, n) for path, n in found if n is not None]


def date_outcome(v):
    if not isinstance(v, dict) or "$date" not in v:
        return "date_wrong_shape", None
    ms = v["$date"]
    if not is_number(ms) or not (MIN_MS <= ms <= MAX_MS):
        return "date_invalid", None
    whole = int(ms)
    instant = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=whole)
    return "date_valid", instant


def audit(lines: list[tuple[str, int, str]]) -> list[tuple]:
    """Findings (file, record_index, rule, path, value) for landing lines (file_path, line_no, line)."""
    out = []
    by_file: dict[str, list] = {}
    for path, no, line in lines:
        ok, doc = parse(line)
        if not ok:
            out.append((path, no, "invalid_json", None, None))
        elif not isinstance(doc, dict):
            out.append((path, no, "not_an_object", None, None))
        else:
            by_file.setdefault(path, []).append((no, doc))
    for path, records in by_file.items():
        records.sort(key=lambda r: r[0])
        ent = entity(path)
        baseline = set(records[0][1])
        for no, doc in records:
            for p, n in negatives(doc):
                out.append((path, no, "negative_value", p, n))
            if set(doc) != baseline:
                out.append((path, no, "schema_mismatch", None, None))
            for k, v in doc.items():
                if v is None:
                    out.append((path, no, "null_field", k, None))
                if isinstance(v, list) and not v:
                    out.append((path, no, "empty_list", k, None))
                if is_number(v) and v < 0 and any(w in k.lower() for w in MEASURES):
                    out.append((path, no, "negative_measure", k, None))
                if k in DATE_FIELDS:
                    outcome, instant = date_outcome(v)
                    text = instant.strftime("%Y-%m-%d %H:%M:%S.") + f"{instant.microsecond // 1000:03d}" if instant else None
                    out.append((path, no, outcome, k, text))
            for k in REQUIRED.get(ent, ()):
                if k not in doc:
                    out.append((path, no, "date_missing", k, None))
            if "_id" in doc:
                idv = doc["_id"]
                if not isinstance(idv, dict) or "$oid" not in idv:
                    out.append((path, no, "id_wrong_shape", "_id", None))
                elif not isinstance(idv["$oid"], str):
                    out.append((path, no, "oid_not_string", "_id", None))
        if "_id" in records[0][1]:
            seen: dict[tuple, list] = {}
            for no, doc in records:
                idv = doc.get("_id")
                if isinstance(idv, dict) and "$oid" in idv:
                    oid = idv["$oid"]
                    key = (True, oid) if isinstance(oid, str) else (False, json.dumps(oid, separators=(",", ":")))
                    seen.setdefault(key, []).append(no)
            for (_, text), nos in seen.items():
                if len(nos) > 1:
                    out.append((path, min(nos), "duplicate_oid", "_id.$oid", text))
    return out
