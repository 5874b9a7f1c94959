"""A brute-force, row-at-a-time model of the report rules, for checking the Spark jobs.

Plain Python over ``pyarrow`` tables: slow and simple on purpose, and shares
no code with the library.
"""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

REPORT = [
    ("position", "point"), ("hex", "str"), ("reg_number", "str"), ("flag", "str"), ("alt", "double"),
    ("dir", "double"), ("speed", "int"), ("v_speed", "int"), ("flight_number", "str"), ("flight_icao", "str"),
    ("flight_iata", "str"), ("dep_icao", "str"), ("dep_iata", "str"), ("arr_icao", "str"), ("arr_iata", "str"),
    ("airline_icao", "str"), ("airline_iata", "str"), ("aircraft_icao", "str"), ("status", "str"), ("updated", "long"),
]
NAMES = [n for n, _ in REPORT]
BAD = object()


class Num:
    """A JSON number with its literal text."""

    def __init__(self, text: str, is_int: bool):
        self.text, self.is_int = text, is_int


def _loads(text: str):
    return json.loads(
        text,
        parse_int=lambda t: Num(t, True),
        parse_float=lambda t: Num(t, False),
        parse_constant=lambda t: Num(t, False),
    )


def _typed(value, kind):
    if value is None:
        return None
    if kind == "str":
        if isinstance(value, str):
            return value
        if isinstance(value, Num):
            return value.text
        return BAD
    if kind == "double":
        if isinstance(value, Num):
            return float(value.text)
        return BAD
    if kind in ("int", "long"):
        if isinstance(value, Num) and value.is_int:
            v = int(value.text)
            bits = 31 if kind == "int" else 63
            return v if -(2**bits) <= v < 2**bits else BAD
        return BAD
    if kind == "point":
        if isinstance(value, dict):
            lat, lon = _typed(value.get("lat"), "double"), _typed(value.get("lon"), "double")
            bad = lat is BAD or lon is BAD
            out = (None if lat is BAD else lat, None if lon is BAD else lon)
            return (out, bad)
        return BAD
    raise ValueError(kind)


def decode(payload: bytes | None):
    """Return (fields dict, reason) for one payload."""
    empty = dict.fromkeys(NAMES)
    if payload is None or len(payload) == 0:
        return empty, "empty"
    text = payload.decode("utf-8", "replace")
    try:
        obj = _loads(text)
    except ValueError:
        return empty, "not_object"
    if not isinstance(obj, dict):
        return empty, "not_object"
    out, bad = {}, False
    for name, kind in REPORT:
        v = _typed(obj.get(name), kind)
        if kind == "point" and isinstance(v, tuple):
            v, b = v
            bad = bad or b
        if v is BAD:
            bad, v = True, None
        out[name] = v
    return out, ("bad_field" if bad else None)


_DEC = re.compile(r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$")


def airport_dimension(path: str) -> dict:
    rows = pq.read_table(path).to_pylist()
    best = {}
    for r in rows:
        ok = True
        for c in ("lat", "lon"):
            v = r[c]
            if v is None or not _DEC.match(v) or not math.isfinite(float(v)):
                ok = False
        if not ok or r["iata"] is None:
            continue
        cur = best.get(r["iata"])
        if cur is None or r["row_no"] > cur["row_no"]:
            best[r["iata"]] = {**r, "lat": float(r["lat"]), "lon": float(r["lon"])}
    return best


def _valid(p):
    lat, lon = p
    return (lat is not None and lon is not None and not math.isnan(lat) and not math.isnan(lon)
            and -90 <= lat <= 90 and -180 <= lon <= 180)


def enrich_row(rep: dict, dim: dict):
    """Enriched row or None when dropped for a missing position."""
    pos = rep["position"]
    if pos is None or pos[0] is None or pos[1] is None:
        return None
    out = dict(rep)
    out["hex"] = rep["hex"] if rep["hex"] is not None and len(rep["hex"]) == 6 else None
    d, a = dim.get(rep["dep_iata"]), dim.get(rep["arr_iata"])
    dc, ac = (d or {}).get("country_code"), (a or {}).get("country_code")
    out["type"] = "Unknown" if not dc or not ac else ("Domestic" if dc == ac else "International")
    out["dep_pos"] = (d["lat"], d["lon"]) if d else (0.0, 0.0)
    out["arr_pos"] = (a["lat"], a["lon"]) if a else (0.0, 0.0)
    out["Departure"] = d["Name"] if d else None
    out["Arrival"] = a["Name"] if a else None
    return out


def serving_reason(row: dict):
    if row["reg_number"] is None:
        return "null_key"
    for c, reason in (("position", "bad_position"), ("dep_pos", "bad_dep_pos"), ("arr_pos", "bad_arr_pos")):
        if not _valid(row[c]):
            return reason
    return None


def messages(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def pipeline(data_dir: str):
    """Decoded, enriched and accepted rows of the message table, by the rules above."""
    dim = airport_dimension(f"{data_dir}/airports.parquet")
    decoded, quarantine, enriched, accepted, rejects = [], [], [], [], []
    for m in messages(f"{data_dir}/flight_messages.parquet"):
        fields, reason = decode(m["payload"])
        ids = {"partition_id": m["partition_id"], "msg_offset": m["msg_offset"], "msg_ts": m["msg_ts"]}
        rep = {**ids, **fields}
        decoded.append(rep)
        if reason:
            quarantine.append({**ids, "reason": reason})
        e = enrich_row(rep, dim)
        if e is None:
            continue
        enriched.append(e)
        r = serving_reason(e)
        if r:
            rejects.append({**ids, "reg_number": e["reg_number"], "reason": r})
        else:
            accepted.append(e)
    return {"decoded": decoded, "quarantine": quarantine, "enriched": enriched, "accepted": accepted,
            "rejects": rejects, "dim": dim}


def latest(rows: list[dict], order) -> dict:
    best = {}
    for r in rows:
        k = r["reg_number"]
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return best
