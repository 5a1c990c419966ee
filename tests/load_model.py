"""A plain-Python model of the warehouse builders, used to check the Spark builders row by row."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from .audit_model import MAX_MS, MIN_MS, is_number, parse

DECIMAL_TEXT = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
INTEGRAL_TEXT = re.compile(r"^\s*[+-]?[0-9]+(\.0*)?\s*$")


def text(v):
    return v if isinstance(v, str) else None


def boolean(v):
    return v if isinstance(v, bool) else None


def instant(v):
    if not isinstance(v, dict) or "$date" not in v:
        return None
    ms = v["$date"]
    if not is_number(ms) or not (MIN_MS <= ms <= MAX_MS):
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(ms))


def date_id(v):
    t = instant(v)
    return None if t is None else t.year * 10000 + t.month * 100 + t.day


def money(v):
    if is_number(v):
        d = Decimal(str(v)) if isinstance(v, float) else Decimal(v)
    elif isinstance(v, str) and DECIMAL_TEXT.match(v):
        d = Decimal(v.strip())
    else:
        return None
    try:
        q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return q if abs(q) < Decimal("100000000") else None


def integer(v):
    if is_number(v):
        d = Decimal(str(v)) if isinstance(v, float) else Decimal(v)
    elif isinstance(v, str) and INTEGRAL_TEXT.match(v):
        d = Decimal(v.strip())
    else:
        return None
    if d != d.to_integral_value():
        return None
    i = int(d)
    return i if -(2**31) <= i < 2**31 else None


def records(lines, file_name):
    """(position, oid, doc) of object records with a string oid in files named ``file_name``."""
    out = []
    for path, no, line in lines:
        if path.rsplit("/", 1)[-1] != file_name:
            continue
        ok, doc = parse(line)
        if not ok or not isinstance(doc, dict):
            continue
        idv = doc.get("_id")
        if isinstance(idv, dict) and isinstance(idv.get("$oid"), str):
            out.append(((path, no), idv["$oid"], doc))
    return out


def latest(recs, order):
    best = {}
    for pos, oid, doc in recs:
        key = order(pos, doc)
        if oid not in best or key > best[oid][0]:
            best[oid] = (key, doc)
    return {oid: doc for oid, (_, doc) in best.items()}


def by_position(pos, doc):
    return pos


def by_version(pos, doc):
    t = instant(doc.get("modifyDate"))
    return (t is not None, t or dt.datetime.min, pos)


def dim_user(lines):
    out = []
    for oid, d in latest(records(lines, "users.json"), by_position).items():
        out.append((oid, boolean(d.get("active")), instant(d.get("createdDate")), instant(d.get("lastLogin")),
                    text(d.get("role")), text(d.get("signUpSource")), text(d.get("state"))))
    return out


def dim_brand(lines):
    out = []
    for oid, d in latest(records(lines, "brands.json"), by_position).items():
        out.append((oid, text(d.get("cpgId")), text(d.get("barcode")), text(d.get("brandCode")), text(d.get("category")),
                    text(d.get("categoryCode")), text(d.get("name")), boolean(d.get("topBrand"))))
    return out


def dim_cpg(lines):
    names = {}
    for _, _, d in records(lines, "brands.json"):
        cpg = text(d.get("cpgId"))
        if cpg is None:
            continue
        name = text(d.get("cpgName"))
        current = names.get(cpg)
        names[cpg] = name if current is None else (current if name is None else max(current, name))
    return list(names.items())


def fact_receipt(lines):
    out = []
    for oid, d in latest(records(lines, "receipts.json"), by_version).items():
        out.append((oid, text(d.get("userId")), date_id(d.get("purchaseDate")), date_id(d.get("dateScanned")),
                    date_id(d.get("finishedDate")), date_id(d.get("pointsAwardedDate")), integer(d.get("bonusPointsEarned")),
                    text(d.get("bonusPointsEarnedReason")), money(d.get("pointsEarned")), integer(d.get("purchasedItemCount")),
                    money(d.get("totalSpent")), text(d.get("rewardsReceiptStatus"))))
    return out


def fact_receipt_item(lines, brand_rows):
    lookup = {}
    for brand_id, barcode in brand_rows:
        if barcode is not None and brand_id is not None:
            lookup[barcode] = min(lookup.get(barcode, brand_id), brand_id)
    out = []
    for oid, d in latest(records(lines, "receipts.json"), by_version).items():
        items = d.get("rewardsReceiptItemList")
        if not isinstance(items, list):
            continue
        for it in items:
            if not isinstance(it, dict):
                continue
            barcode = text(it.get("barcode"))
            out.append((oid, lookup.get(barcode), barcode, text(it.get("description")), money(it.get("finalPrice")),
                        money(it.get("itemPrice")), integer(it.get("quantityPurchased")), boolean(it.get("needsReview")),
                        text(it.get("partnerItemId")), boolean(it.get("preventTargetGapPoints")),
                        text(it.get("userFlaggedBarcode")), boolean(it.get("userFlaggedNewItem")),
                        money(it.get("userFlaggedPrice")), integer(it.get("userFlaggedQuantity"))))
    return out
