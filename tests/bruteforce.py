"""A slow, obviously-correct model of the ingest, in plain Python.

Used only by the tests: it reads the same Parquet tables with pandas, parses
each file with ``json.loads`` and replays the merge file by file, so the Spark
jobs can be compared with a version that shares none of their code.
"""

from __future__ import annotations

import json
import re
from datetime import date, datetime

import pandas as pd

DATA_FILE = re.compile(r".*_employees_details\.json$")


def base_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def file_date(name: str):
    m = re.match(r"^(\d{8})_", name)
    if not m:
        return None
    try:
        return datetime.strptime(m.group(1), "%Y%m%d").date()
    except ValueError:
        return None


def order_key(row) -> tuple:
    d = file_date(base_name(row["path"])) or date(9999, 12, 31)
    return (d, row["path"], row["modification_time"])


def infer(v):
    """Type of one JSON value, as JSON schema inference sees it."""
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return ("struct", {k: infer(x) for k, x in v.items()})
    if isinstance(v, list):
        t = "null"
        for x in v:
            t = merge(t, infer(x))
        return ("array", t)
    return "string"


def merge(a, b):
    if a == "null":
        return b
    if b == "null":
        return a
    if a == b:
        return a
    if isinstance(a, str) and isinstance(b, str) and {a, b} == {"bigint", "double"}:
        return "double"
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "struct":
        fields = dict(a[1])
        for k, t in b[1].items():
            fields[k] = merge(fields.get(k, "null"), t)
        return ("struct", fields)
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "array":
        return ("array", merge(a[1], b[1]))
    return "string"


def leaves(t, path=()) -> list[tuple[tuple, str]]:
    """(path steps, type) of every leaf; '[]' marks an array step."""
    if isinstance(t, tuple) and t[0] == "struct":
        out = []
        for k in sorted(t[1]):
            out += leaves(t[1][k], path + (k,))
        return out
    if isinstance(t, tuple) and t[0] == "array":
        return leaves(t[1], path + ("[]",))
    return [(path, t)]


def parse_file(content: str):
    """(records, leaves, reason) of a landing file."""
    try:
        v = json.loads(content)
    except (ValueError, TypeError):
        return None, [], "unparsable"
    if isinstance(v, dict):
        recs = [v]
    elif isinstance(v, list) and all(isinstance(e, dict) for e in v):
        recs = v
    else:
        return None, [], "not_object"
    t = "null"
    for r in recs:
        t = merge(t, infer(r))
    found = leaves(t) if t != "null" else []
    names = [[k for k in p if k != "[]"][-1].lower() for p, _ in found]
    if len(names) != len(set(names)):
        return recs, found, "leaf_clash"
    return recs, found, None


def _get(obj, keys):
    for k in keys:
        if not isinstance(obj, dict) or k not in obj:
            return None
        obj = obj[k]
    return obj


def flat_rows(recs, found, keep_empty: bool = False) -> list[dict]:
    """Flat rows keyed by lower-case leaf name (top-level arrays only)."""
    arrays = sorted({p[: p.index("[]")] for p, _ in found if "[]" in p})
    out = []
    for r in recs:
        combos = [({}, {})]
        for a in arrays:
            elems = _get(r, a)
            items = list(enumerate(elems)) if isinstance(elems, list) and elems else []
            if not items:
                if not keep_empty:
                    combos = []
                    break
                items = [(None, None)]
            combos = [
                ({**ix, a: i}, {**el, a: e}) for ix, el in combos for i, e in items
            ]
        for ix, el in combos:
            row = {}
            for p, _t in found:
                name = [k for k in p if k != "[]"][-1].lower()
                if "[]" in p:
                    cut = p.index("[]")
                    a, rest = p[:cut], p[cut + 1:]
                    row[name] = _get(el.get(a), rest) if rest else el.get(a)
                else:
                    row[name] = _get(r, p)
            row["_index"] = ix
            out.append(row)
    return out


EMPLOYEE_COLUMNS = ["id", "name", "position", "joinedOn", "type", "currency", "value",
                    "isDeleted", "email", "file_name", "load_timestamp"]


def _as_double(v):
    if v is None or isinstance(v, bool):
        return None
    return float(v)


def employee_tuple(row: dict, file_name: str, load_ts) -> tuple:
    return (
        row.get("id"), row.get("name"), row.get("position"), row.get("joinedon"),
        row.get("type"), row.get("currency"), _as_double(row.get("value")),
        row.get("isdeleted"), row.get("email"), file_name, load_ts,
    )


def stored_tuples(emp: pd.DataFrame) -> list[tuple]:
    out = []
    for r in emp.to_dict("records"):
        out.append((
            r["id"], r["name"], r["position"], r["joinedOn"], r["type"], r["currency"],
            None if pd.isna(r["value"]) else float(r["value"]),
            None if pd.isna(r["isDeleted"]) else bool(r["isDeleted"]),
            r["email"], r["file_name"], r["load_timestamp"],
        ))
    return [tuple(None if (isinstance(x, float) and x != x) else x for x in t) for t in out]


def read(dir_: str, name: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{dir_}/{name}.parquet")
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = [None if pd.isna(x) else x.to_pydatetime().replace(tzinfo=None) for x in df[c]]
    return df


def pending_files(dir_: str, ignore_ledger: bool = False) -> list[dict]:
    land = read(dir_, "hr_landing")
    files = [r for r in land.to_dict("records") if DATA_FILE.match(base_name(r["path"]))]
    if not ignore_ledger:
        led = read(dir_, "hr_ledger")
        seen = {(p, t) for p, t in zip(led["path"], led["modification_time"])}
        files = [r for r in files if (r["path"], r["modification_time"]) not in seen]
    return sorted(files, key=order_key)


def replay(dir_: str, load_ts, start_empty: bool = False, ignore_ledger: bool = False,
           only_first: bool = False, without: str | None = None) -> list[tuple]:
    """The employee table after merging pending files one by one, as tuples.

    Files with ``without`` in their path are left out.
    """
    table = [] if start_empty else stored_tuples(read(dir_, "hr_employees"))
    files = pending_files(dir_, ignore_ledger)
    if only_first:
        files = files[:1]
    for f in files:
        if without and without in f["path"]:
            continue
        recs, found, reason = parse_file(f["content"])
        if reason:
            continue
        rows = flat_rows(recs, found)
        ids = {r.get("id") for r in rows if r.get("id") is not None}
        table = [t for t in table if t[0] is None or t[0] not in ids]
        table += [employee_tuple(r, base_name(f["path"]), load_ts) for r in rows]
    return table


def data_files(dir_: str) -> list[dict]:
    land = read(dir_, "hr_landing")
    return [r for r in land.to_dict("records") if DATA_FILE.match(base_name(r["path"]))]


def leaf_type(t: str) -> str:
    return "string" if t == "null" else t


def path_text(p: tuple) -> str:
    out = ""
    for k in p:
        out = out + "[]" if k == "[]" else (f"{out}.{k}" if out else k)
    return out


def fingerprint(found) -> str:
    import hashlib
    items = sorted(f"{path_text(p)}:{leaf_type(t)}" for p, t in found)
    return hashlib.sha256(",".join(items).encode()).hexdigest()


def text(v):
    """A JSON value as text the way a string column receives it."""
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))
