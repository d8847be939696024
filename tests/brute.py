"""Plain-Python restatements of the feed parsing rules, used as test oracles.

They read the landed Parquet files with pandas and parse payloads with the
standard json and csv modules, one response at a time.
"""

from __future__ import annotations

import csv
import io
import json
import math

import pandas as pd


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def loads(text):
    try:
        return json.loads(text)
    except (ValueError, TypeError):
        return None


def number(value):
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        try:
            out = float(value.strip())
        except ValueError:
            return None
        return None if math.isnan(out) or math.isinf(out) else out
    return None


def maybe_int(value):
    """A nullable integer column value from pandas (NaN means null)."""
    return None if value is None or (isinstance(value, float) and math.isnan(value)) else int(value)


def ts(value) -> int:
    return int(pd.Timestamp(value).value // 1000)


def projection_entries(data_dir: str) -> list[dict]:
    rows = []
    for page in load(data_dir, "projection_pages").itertuples():
        doc = loads(page.payload)
        body = doc.get("body") if isinstance(doc, dict) else None
        members = body.get("playerProjections") if isinstance(body, dict) else None
        if not isinstance(members, dict):
            continue
        for key, e in members.items():
            e = e if isinstance(e, dict) else {}
            fp = e.get("fantasyPointsDefault")
            ppr = fp.get("PPR") if isinstance(fp, dict) else None
            stats = {}
            for group, prefix in (("Passing", "pass_"), ("Rushing", "rush_"), ("Receiving", "rec_")):
                g = e.get(group)
                if isinstance(g, dict):
                    for k, v in g.items():
                        stats[prefix + k.lower()] = number(v)
            pid = e.get("playerID")
            rows.append({
                "page_id": page.page_id, "season": page.season, "week": page.week,
                "fetched_at": ts(page.fetched_at), "member_key": key,
                "player_id": None if pid is None else str(pid),
                "pos": e.get("pos"), "full_name": e.get("longName"),
                "fantasy_pts": 0.0 if ppr is None else number(ppr),
                "fumbles_lost": 0.0 if e.get("fumblesLost") is None else number(e.get("fumblesLost")),
                "stats": stats,
            })
    return rows


def projections_weekly(data_dir: str) -> list[dict]:
    best: dict = {}
    for r in projection_entries(data_dir):
        key = (r["season"], r["week"], r["member_key"])
        if key not in best or (r["fetched_at"], r["page_id"]) > (best[key]["fetched_at"], best[key]["page_id"]):
            best[key] = r
    return [{**r, "position": None if r["pos"] is None else r["pos"].upper()} for r in best.values()]


def csv_entries(row) -> list[dict] | None:
    if (row.content_type or "").strip().lower() != "text/csv":
        return None
    records = list(csv.reader(io.StringIO(row.payload)))
    if not records:
        return None
    header = records[0]
    if not {"Player", "Pos", "ADP"} <= set(header):
        return None
    idx = {name: header.index(name) for name in ("Player", "Pos", "ADP")}
    out = []
    for rec in records[1:]:
        if not rec:
            continue

        def field(name):
            i = idx[name]
            return rec[i] if i < len(rec) else None

        adp = field("ADP")
        out.append({"full_name": field("Player"), "position": field("Pos"),
                    "adp": None if adp is None or adp.strip() == "" else number(adp)})
    return out


def keyed_entries(doc) -> list[dict] | None:
    if not isinstance(doc, dict):
        return None
    if isinstance(doc.get("players"), dict):
        items = list(doc["players"].values())
    elif isinstance(doc.get("overall"), list):
        items = doc["overall"]
    else:
        return None
    return [{"full_name": e.get("name"), "position": e.get("position"), "adp": number(e.get("adp"))}
            for e in items if isinstance(e, dict)]


def first_present(e: dict, names):
    for n in names:
        if e.get(n) is not None:
            return e.get(n)
    return None


def grouped_entries(doc) -> list[dict] | None:
    if isinstance(doc, dict):
        items = [x for v in doc.values() if isinstance(v, list) for x in v]
    elif isinstance(doc, list):
        items = doc
    else:
        return None
    return [{"full_name": first_present(e, ("full_name", "name", "player_name")),
             "position": first_present(e, ("position", "pos")),
             "adp": number(first_present(e, ("adp", "overall", "average_pick")))}
            for e in items if isinstance(e, dict)]


def adp_entries(row) -> list[dict] | None:
    if row.source == "fantasypros":
        return csv_entries(row)
    doc = loads(row.payload)
    if row.source == "underdog":
        return keyed_entries(doc)
    if row.source == "ffc":
        out = grouped_entries(doc)
        return out if out else None
    return None


def latest(rows: list, key, version) -> list:
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or version(r) > version(best[k]):
            best[k] = r
    return list(best.values())
