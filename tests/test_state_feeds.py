"""State from API snapshots and CSV lines, the combined feed, and state-table dashboards on landed data."""

from __future__ import annotations

import collections
import struct

import model as M
import pyarrow.parquet as pq
from helpers import assert_same

from contrail.plans import geo, movement


def _f32(x):
    return None if x is None else struct.unpack("f", struct.pack("f", x))[0]


def _state_from(rows, dim, order):
    accepted = []
    for r in rows:
        e = M.enrich_row(r, dim)
        if e is not None and M.serving_reason(e) is None:
            accepted.append(e)
    best = M.latest(accepted, order)
    return [{**r, "alt": _f32(r["alt"]), "dir": _f32(r["dir"])} for r in best.values()]


def test_hourly_departures(spark, small_dir):
    legs = movement.flight_legs(spark, small_dir).collect()
    groups = collections.defaultdict(list)
    for leg in legs:
        if leg.dep_iata is not None:
            groups[(leg.dep_iata, leg.first_updated // 3600 * 3600)].append(leg.reg_number)
    expected = [{"dep_iata": d, "hour_start": h, "legs": len(v), "aircraft": len(set(v))} for (d, h), v in groups.items()]
    assert_same(movement.hourly_departures(spark, small_dir).collect(), expected, ["dep_iata", "hour_start", "legs", "aircraft"])


def test_arrivals_board_and_near_airports(spark, small_dir):
    from test_movement_geo_graph import _hav

    dim = M.airport_dimension(f"{small_dir}/airports.parquet")
    st = pq.read_table(f"{small_dir}/flight_state.parquet").to_pylist()
    by = collections.defaultdict(list)
    for s in st:
        a = dim.get(s["arr_iata"])
        if a is not None:
            by[s["arr_iata"]].append((_hav(s["position"]["lat"], s["position"]["lon"], a["lat"], a["lon"]), s["reg_number"]))
    board = []
    for code, items in by.items():
        for rank, (d, reg) in enumerate(sorted(items)[:10], 1):
            board.append({"arr_iata": code, "reg_number": reg, "rank": rank, "distance_km": d})
    assert_same(geo.arrivals_board(spark, small_dir).collect(), board, ["arr_iata", "reg_number", "rank", "distance_km"], digits=6)
    near = [{"iata": a["iata"], "reg_number": s["reg_number"]} for s in st for a in dim.values()
            if _hav(s["position"]["lat"], s["position"]["lon"], a["lat"], a["lon"]) <= 50.0]
    assert_same(geo.aircraft_near_airports(spark, small_dir).select("iata", "reg_number").collect(), near, ["iata", "reg_number"])


def test_route_leg_durations(spark, small_dir):
    import math

    legs = movement.flight_legs(spark, small_dir).collect()
    durations = collections.defaultdict(list)
    for leg in legs:
        if leg.dep_iata is not None and leg.arr_iata is not None:
            durations[(leg.dep_iata, leg.arr_iata)].append(leg.last_updated - leg.first_updated)
    got = {(r.dep_iata, r.arr_iata): r for r in movement.route_leg_durations(spark, small_dir).collect()}
    assert set(got) == set(durations)
    for k, vals in durations.items():
        r = got[k]
        vals.sort()
        assert r.legs == len(vals) and abs(r.mean_seconds - sum(vals) / len(vals)) < 1e-6
        for p, v in ((0.5, r.median_seconds), (0.9, r.p90_seconds)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i - math.ceil(p * len(vals))) for i in ranks) <= 0.01 * len(vals) + 1


def test_airport_dwell_times(spark, small_dir):
    from test_movement_geo_graph import _hav

    m = M.pipeline(small_dir)
    dim = list(m["dim"].values())
    seen, points = set(), []
    for r in m["accepted"]:
        key = (r["partition_id"], r["msg_offset"], r["msg_ts"])
        if r["updated"] is None or key in seen:
            continue
        seen.add(key)
        lat, lon = r["position"]
        best = min(((_hav(lat, lon, a["lat"], a["lon"]), a["iata"]) for a in dim), default=None)
        near = best[1] if best is not None and best[0] <= 50.0 else None
        points.append((r["reg_number"], r["updated"], *key, near))
    by = collections.defaultdict(list)
    for p in points:
        by[p[0]].append(p)
    expected = []
    for reg, rows in by.items():
        rows.sort(key=lambda p: (p[1], p[4], p[2], p[3]))
        run = []
        for p in rows + [None]:
            if run and (p is None or p[5] != run[-1][5]):
                if run[-1][5] is not None:
                    ups = [x[1] for x in run]
                    expected.append({"reg_number": reg, "iata": run[-1][5], "arrived": min(ups), "left": max(ups),
                                     "dwell_seconds": max(ups) - min(ups), "reports": len(run)})
                run = []
            if p is not None:
                run.append(p)
    cols = ["reg_number", "iata", "arrived", "left", "dwell_seconds", "reports"]
    assert_same(geo.airport_dwell_times(spark, small_dir).collect(), expected, cols)
