"""Sequence, proximity and graph jobs against straightforward Python versions."""

from __future__ import annotations

import collections
import math

import model as M
import pytest
from helpers import assert_same
from pyspark.sql import functions as F

from contrail.functions.columns import EARTH_RADIUS_KM
from contrail.operators.geo import nearest, pairs_within
from contrail.operators.graph import connected_components, shortest_hops
from contrail.plans import geo, movement


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, max(0.0, a))))


@pytest.fixture(scope="module")
def accepted(small_dir):
    return [r for r in M.pipeline(small_dir)["accepted"] if r["updated"] is not None]


def _sequences(rows):
    by = collections.defaultdict(list)
    for r in rows:
        by[r["reg_number"]].append(r)
    for k in by:
        by[k].sort(key=lambda r: (r["updated"], r["msg_ts"], r["partition_id"], r["msg_offset"]))
    return by


def test_flight_legs(spark, small_dir, accepted):
    expected = []
    for reg, rows in _sequences(accepted).items():
        legs = []
        for r in rows:
            key = (r["flight_iata"], r["dep_iata"], r["arr_iata"])
            if legs and legs[-1]["key"] == key:
                legs[-1]["rows"].append(r)
            else:
                legs.append({"key": key, "rows": [r]})
        for i, leg in enumerate(legs, 1):
            ups = [r["updated"] for r in leg["rows"]]
            expected.append({"reg_number": reg, "leg_no": i, "flight_iata": leg["key"][0], "dep_iata": leg["key"][1],
                             "arr_iata": leg["key"][2], "first_updated": min(ups), "last_updated": max(ups),
                             "reports": len(ups)})
    cols = list(expected[0])
    assert_same(movement.flight_legs(spark, small_dir).collect(), expected, cols)


def test_status_transitions(spark, small_dir, accepted):
    counts = collections.Counter()
    for rows in _sequences(accepted).values():
        for a, b in zip(rows, rows[1:]):
            if a["status"] is not None and b["status"] is not None and a["status"] != b["status"]:
                counts[(a["status"], b["status"])] += 1
    expected = [{"from_status": f, "to_status": t, "transitions": n} for (f, t), n in counts.items()]
    assert_same(movement.status_transitions(spark, small_dir).collect(), expected, ["from_status", "to_status", "transitions"])


def test_position_jumps_and_tracks(spark, small_dir, accepted):
    pts = collections.defaultdict(set)
    for r in accepted:
        pts[r["reg_number"]].add((r["updated"], r["position"][0], r["position"][1]))
    jumps, tracks = [], []
    for reg, s in pts.items():
        seq = sorted(s)
        tracks.append({"reg_number": reg, "n_points": len(seq), "points": seq})
        for a, b in zip(seq, seq[1:]):
            if b[0] > a[0]:
                d = _hav(a[1], a[2], b[1], b[2])
                kmh = d / ((b[0] - a[0]) / 3600)
                if kmh > 1500:
                    jumps.append({"reg_number": reg, "from_updated": a[0], "to_updated": b[0], "distance_km": d, "implied_kmh": kmh})
    assert_same(movement.position_jumps(spark, small_dir).collect(), jumps,
                ["reg_number", "from_updated", "to_updated", "distance_km", "implied_kmh"], digits=6)
    assert_same(movement.aircraft_tracks(spark, small_dir).collect(), tracks, ["reg_number", "n_points", "points"])


def test_hourly_active_aircraft(spark, small_dir, accepted):
    hours = collections.defaultdict(list)
    for r in accepted:
        hours[r["updated"] // 3600 * 3600].append(r["reg_number"])
    expected = [{"hour_start": h, "aircraft": len(set(v)), "reports": len(v)} for h, v in hours.items()]
    assert_same(movement.hourly_active_aircraft(spark, small_dir).collect(), expected, ["hour_start", "aircraft", "reports"])


# Made-up points that straddle the antimeridian and sit near a pole.
EDGE_POINTS = [("A1", 0.0, 179.9), ("A2", 0.0, -179.9), ("A3", 89.9, 0.0), ("A4", 89.9, 180.0), ("A5", -45.0, 10.0)]
EDGE_AIRPORTS = [("P1", 0.1, -179.95), ("P2", 89.95, 90.0), ("P3", -45.2, 10.1), ("P4", 10.0, 10.0)]


def test_nearest_and_pairs_within_are_exact(spark):
    left = spark.createDataFrame(EDGE_POINTS, "reg_number string, lat double, lon double")
    right = spark.createDataFrame(EDGE_AIRPORTS, "iata string, lat double, lon double")
    got = {r.reg_number: r.iata for r in nearest(left, "reg_number", right, "iata", start_km=5).collect()}
    want = {k: min(EDGE_AIRPORTS, key=lambda a: (_hav(la, lo, a[1], a[2]), a[0]))[0] for k, la, lo in EDGE_POINTS}
    assert got == want
    pairs = pairs_within(left, right, 50.0).select("reg_number", "iata").collect()
    want_pairs = [{"reg_number": k, "iata": a[0]} for k, la, lo in EDGE_POINTS for a in EDGE_AIRPORTS
                  if _hav(la, lo, a[1], a[2]) <= 50.0]
    assert_same(pairs, want_pairs, ["reg_number", "iata"])


def test_nearest_airport_on_state(spark, small_dir):
    state = spark.read.parquet(f"{small_dir}/flight_state.parquet").collect()
    dim = M.airport_dimension(f"{small_dir}/airports.parquet")
    expected = []
    for s in state:
        best = min(dim.values(), key=lambda a: (_hav(s.position.lat, s.position.lon, a["lat"], a["lon"]), a["iata"]))
        expected.append({"reg_number": s.reg_number, "iata": best["iata"],
                         "distance_km": _hav(s.position.lat, s.position.lon, best["lat"], best["lon"])})
    assert_same(geo.nearest_airport(spark, small_dir).collect(), expected, ["reg_number", "iata", "distance_km"], digits=6)


def test_graph_searches(spark):
    edges = [("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("E", "F"), ("G", "G"), ("D", "B")]
    df = spark.createDataFrame(edges, "src string, dst string")
    src = spark.createDataFrame([("A",)], "node string")
    hops = {r.node: r.hops for r in shortest_hops(df, src).collect()}
    assert hops == {"A": 0, "B": 1, "C": 2, "D": 3}
    comps = {r.node: r.label for r in connected_components(df).collect()}
    assert comps == {"A": "A", "B": "A", "C": "A", "D": "A", "E": "E", "F": "E", "G": "G"}


def test_components_read_the_edges_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(code):
        read.add(1)
        return code

    pairs = [("a", "b"), ("c", "b"), ("d", "e"), ("f", "f"), ("e", "d")]
    edges = spark.createDataFrame(pairs, "src string, dst string").withColumn("src", F.udf(seen, "string").asNondeterministic()("src"))
    found = {r.node: r.label for r in connected_components(edges).collect()}
    assert found == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f"}
    assert read.value == len(pairs)
