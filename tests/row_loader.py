"""A plain-Python loader of landed CSV drops: the brute-force check of the Spark loader in tests.

It applies the load rules row by row on the driver, which is only viable for
the small test tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from tillroll.sources.tables import SPECS

NAMES = {s.name: f"{s.name}.csv" for s in SPECS}


def _long(raw):
    if raw is None or not re.fullmatch(r"[+-]?[0-9]+", raw):
        return None
    v = int(raw)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def _decimal(raw, precision=12, scale=2):
    if raw is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", raw):
        return None
    try:
        v = Decimal(raw).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if len(v.as_tuple().digits) <= precision or abs(v) < 1 else None


def _day(raw):
    if raw is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw[:10]):
        return None
    if len(raw) > 10 and raw[10] not in "T ":
        return None
    try:
        return dt.date.fromisoformat(raw[:10])
    except ValueError:
        return None


def _value(raw, type_name):
    if type_name == "bigint":
        return _long(raw)
    if type_name.startswith("decimal"):
        return _decimal(raw)
    if type_name == "date":
        return _day(raw)
    return raw


def load_text(lines, spec, parents):
    """(status, rows, nulled, loaded rows) for one batch of raw lines (None = undecodable)."""
    if any(line is None for line in lines):
        return "read_error", 0, 0, []
    cleaned = [re.sub("\r$", "", re.sub("^﻿", "", line)) for line in lines]
    kept = [line for line in cleaned if line.strip(" ") != ""]
    if not kept:
        return "empty", 0, 0, []
    header = [n if n != "" else None for n in next(csv.reader([kept[0]]))]
    if any(len(next(csv.reader([line]))) > len(header) for line in kept[1:]):
        return "read_error", 0, 0, []
    if any(n not in spec.column_names for n in header) or len(set(header)) < len(header):
        return "rejected", 0, 0, []
    rows, nulled, bad = [], 0, False
    for line in kept[1:]:
        fields = next(csv.reader([line])) if line else [""]
        row = {}
        for name, type_name in spec.columns:
            raw = fields[header.index(name)] if name in header and header.index(name) < len(fields) else None
            raw = None if raw == "" else raw
            value = _value(raw, type_name)
            if raw is not None and value is None:
                nulled += 1
                if name == spec.primary_key:
                    bad = True
            row[name] = value
        rows.append(row)
    key = spec.primary_key
    keys = [r[key] for r in rows if r[key] is not None]
    if bad or len(keys) != len(set(keys)):
        return "rejected", 0, 0, []
    for column, parent, parent_key in spec.references:
        known = {r[parent_key] for r in parents.get(parent, [])}
        if any(r[column] is not None and r[column] not in known for r in rows):
            return "rejected", 0, 0, []
    top = max(keys, default=0)
    for r in rows:
        if r[key] is None:
            top += 1
            r[key] = top
    return "loaded", len(rows), nulled, rows


def ingest_drops(files, lines):
    """Status rows (drop_id, table_name, status, rows_inserted, values_nulled) of every CSV drop."""
    by_file = {}
    for f_id, line_no, line in lines:
        by_file.setdefault(f_id, []).append((line_no, line))
    drops = {}
    for f in files:
        if f["kind"] != "csv":
            continue
        drops.setdefault(f["drop_id"], {})
        if f["file_name"] in NAMES.values():
            best = drops[f["drop_id"]].get(f["file_name"])
            if best is None or (f["received_at"], f["file_id"]) > (best["received_at"], best["file_id"]):
                drops[f["drop_id"]][f["file_name"]] = f
    out = []
    for drop_id, chosen in drops.items():
        parents = {}
        for spec in SPECS:
            f = chosen.get(NAMES[spec.name])
            if f is None:
                out.append((drop_id, spec.name, "missing", 0, 0))
                parents[spec.name] = []
                continue
            text = [line for _, line in sorted(by_file.get(f["file_id"], []), key=lambda x: x[0])]
            status, n, nulled, rows = load_text(text, spec, parents)
            parents[spec.name] = rows
            out.append((drop_id, spec.name, status, n if status == "loaded" else 0,
                        nulled if status == "loaded" else 0))
    return out
