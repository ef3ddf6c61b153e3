"""Plain-Python versions of the normalising and upsert rules.

They work on small lists of rows and serve as the independent answer the
Spark jobs are compared with.
"""

from __future__ import annotations

import json
import math
import re

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
INT_TEXT = re.compile(f"^[{re.escape(WS)}]*[+-]?[0-9]+[{re.escape(WS)}]*$")
DEC_TEXT = re.compile(
    f"^[{re.escape(WS)}]*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[{re.escape(WS)}]*$"
)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


class Reject(Exception):
    pass


def strict_loads(data: bytes | None):
    """Decode bytes as strict JSON; raise Reject with a reason otherwise."""
    if data is None:
        raise Reject("null")
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        raise Reject("utf8") from None

    def pairs(items):
        names = [k for k, _ in items]
        if len(names) != len(set(names)):
            raise ValueError("repeated key")
        return dict(items)

    def constant(name):
        raise ValueError(name)

    try:
        return json.loads(text, object_pairs_hook=pairs, parse_constant=constant)
    except ValueError:
        raise Reject("json") from None


def _is_bool(x):
    return isinstance(x, bool)


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def text_or_null(x):
    if not x:
        return None
    if isinstance(x, str):
        return x.strip() or None
    raise Reject("text")


def text_or_unknown(x):
    if not x:
        return "unknown"
    if isinstance(x, str):
        return x.strip()
    raise Reject("text")


def strict_year(x):
    if not x:
        return None
    if _is_bool(x):
        return 1
    if isinstance(x, int):
        v = x
    elif isinstance(x, float):
        if not math.isfinite(x):
            raise Reject("year")
        v = int(x)
    elif isinstance(x, str) and INT_TEXT.match(x):
        v = int(x.strip(WS))
    else:
        raise Reject("year")
    if not INT_MIN <= v <= INT_MAX:
        raise Reject("year")
    return v


def lenient_rating(x):
    if _is_bool(x):
        return int(x)
    if isinstance(x, int):
        v = x
    elif isinstance(x, float):
        if not math.isfinite(x):
            raise Reject("rating")
        v = int(x)
    elif isinstance(x, str) and INT_TEXT.match(x):
        v = int(x.strip(WS))
    else:
        return 0
    if not INT_MIN <= v <= INT_MAX:
        raise Reject("rating")
    return v


def lenient_price(x):
    if _is_bool(x):
        return float(x)
    if _is_num(x):
        v = float(x)
    elif isinstance(x, str) and DEC_TEXT.match(x):
        v = float(x.strip(WS))
    else:
        return 0.0
    return v if math.isfinite(v) else 0.0


def normalize_api(value: bytes | None) -> dict:
    rec = strict_loads(value)
    if not isinstance(rec, dict):
        raise Reject("object")
    subjects = rec.get("subjects")
    ok_subjects = isinstance(subjects, list) and all(isinstance(s, str) for s in subjects)
    ol_id = rec.get("ol_id")
    return {
        "title": text_or_null(rec.get("title")),
        "author": text_or_null(rec.get("author")),
        "year": strict_year(rec.get("year")),
        "subjects": subjects if ok_subjects else [],
        "ol_id": ol_id if isinstance(ol_id, str) else None,
        "source": "openlibrary",
    }


def normalize_shop(value: bytes | None) -> dict:
    rec = strict_loads(value)
    if not isinstance(rec, dict):
        raise Reject("object")
    return {
        "title": text_or_null(rec.get("title")),
        "price": lenient_price(rec.get("price")),
        "availability": text_or_unknown(rec.get("availability")),
        "rating": lenient_rating(rec.get("rating")),
        "category": text_or_unknown(rec.get("category")).lower(),
        "source": "books_to_scrape",
    }


def consume(rows, topic, normalizer):
    """rows: dicts of message_log. Returns (accepted, rejected) lists."""
    seen = {}
    for r in rows:
        if r["topic"] == topic:
            seen.setdefault((r["partition"], r["offset"]), r)
    accepted, rejected = [], []
    for (p, o), r in sorted(seen.items()):
        try:
            rec = normalizer(r["value"])
        except Reject as exc:
            rejected.append({"partition": p, "offset": o, "batch_id": r["batch_id"],
                             "reason": str(exc)})
            continue
        rec.update(batch_id=r["batch_id"], partition=p, offset=o)
        accepted.append(rec)
    return accepted, rejected


def shop_key(rec):
    return ("title", rec["title"]) if rec["title"] is not None else None


def api_key(rec):
    if isinstance(rec["ol_id"], str) and rec["ol_id"] != "":
        return ("ol_id", rec["ol_id"])
    if rec["title"] is not None and rec["author"] is not None:
        return ("title_author", rec["title"], rec["author"])
    return None


def upsert(stored, records, fields, key_fn, source):
    """Apply records in arrival order to stored rows (dicts with doc_id)."""
    table = {r["doc_id"]: dict(r) for r in stored}
    index = {}
    for r in sorted(table.values(), key=lambda r: r["doc_id"]):
        k = key_fn(r)
        if k is not None and k not in index:
            index[k] = r["doc_id"]
    next_id = max(table, default=0)
    counts = dict(records=0, matched=0, modified=0, upserted=0)
    order = sorted(records, key=lambda r: (r["batch_id"], r["partition"], r["offset"]))
    for rec in order:
        counts["records"] += 1
        k = key_fn(rec)
        vals = {f: rec[f] for f in fields}
        if k is not None and k in index:
            row = table[index[k]]
            counts["matched"] += 1
            if any(row[f] != vals[f] for f in fields):
                counts["modified"] += 1
            row.update(vals)
        else:
            counts["upserted"] += 1
            next_id += 1
            table[next_id] = dict(doc_id=next_id, source=source, **vals)
            if k is not None:
                index[k] = next_id
    return sorted(table.values(), key=lambda r: r["doc_id"]), counts
