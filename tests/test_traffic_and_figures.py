"""Close encounters, map tiles, range figures, airport history, code corrections and payload keys against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import random
import struct

import model as M
import pytest
from helpers import assert_same
from pyspark.sql import functions as F

from contrail.functions.columns import EARTH_RADIUS_KM
from contrail.operators.encounters import close_pairs
from contrail.operators.similar_text import one_edit_pairs
from contrail.operators.tiles import tile_counts
from contrail.plans import figures, traffic
from contrail.sources.airports import airport_versions


@pytest.fixture(scope="module")
def model(small_dir):
    return M.pipeline(small_dir)


def _km(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("busy_cell", [2000, 3])
def test_close_pairs_match_brute_force(spark, busy_cell):
    """Clusters around a hub, the antimeridian, both poles and the zero point, with times before and after 0."""
    rng = random.Random(5)
    centres = [(51.5, 0.0), (10.0, 180.0), (89.99, 40.0), (-90.0, 0.0), (0.0, 0.0)]
    rows = set()
    for k in range(500):
        lat, lon = centres[k % 5 if k % 2 else 0]
        lat = max(-90.0, min(90.0, lat + rng.uniform(-0.12, 0.12)))
        lon = rng.uniform(-180, 180) if abs(lat) > 89 else (lon + rng.uniform(-0.12, 0.12) + 180) % 360 - 180
        rows.add((rng.choice(["A", "B", "B ", "C", "é"]), rng.randrange(-300, 300), lat, lon, rng.randrange(3)))
    rows |= {("A", 2**62, 1.0, 1.0, 1), ("B", 2**62 + 60, 1.0, 1.0, 1), ("C", -(2**63), 1.0, 1.0, 1)}
    expected = [
        {"a": a[:2], "b": b[:2], "distance_km": _km(a[2:4], b[2:4])}
        for a in rows for b in rows
        if a[0] < b[0] and abs(a[1] - b[1]) <= 60 and a[4] == b[4] and _km(a[2:4], b[2:4]) <= 9.26
    ]
    assert len(expected) > 200
    points = spark.createDataFrame(list(rows), "who string, at bigint, lat double, lon double, level int")
    pairs = close_pairs(points, "who", "at", 9.26, 60, F.col("a.level") == F.col("b.level"), busy_cell).collect()
    got = [{"a": tuple(r.a)[:2], "b": tuple(r.b)[:2], "distance_km": r.distance_km} for r in pairs]
    assert_same(got, expected, ["a", "b", "distance_km"], digits=6)


def test_points_are_shuffled_once_for_the_comparison(spark):
    points = spark.range(2000).select(
        F.col("id").cast("string").alias("who"), (F.col("id") * 37).alias("at"),
        (F.col("id") % 120 - 60).cast("double").alias("lat"), (F.col("id") % 340 - 170).cast("double").alias("lon"),
    )
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = close_pairs(points, "who", "at", 9.26, 60, F.lit(True))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_close_encounters_of_landed_reports(spark, data_root):
    data = f"{data_root}/sf0.01"
    flying = {
        (r["reg_number"], r["updated"], *r["position"], struct.unpack("f", struct.pack("f", r["alt"]))[0])
        for r in M.pipeline(data)["accepted"]
        if r["status"] == "en-route" and r["updated"] is not None and r["alt"] is not None and not math.isnan(r["alt"])
    }
    by_minute = collections.defaultdict(list)
    for r in flying:
        by_minute[r[1] // 60].append(r)
    expected = []
    for minute, own in by_minute.items():
        near = [b for m in (minute - 1, minute, minute + 1) for b in by_minute.get(m, [])]
        expected += [
            {"reg_a": a[0], "updated_a": a[1], "reg_b": b[0], "updated_b": b[1], "distance_km": _km(a[2:4], b[2:4]), "alt_diff_m": abs(a[4] - b[4])}
            for a in own for b in near
            if a[0] < b[0] and a[0].strip(" ") != b[0].strip(" ") and abs(a[1] - b[1]) <= 60
            and abs(a[4] - b[4]) <= 304.8 and _km(a[2:4], b[2:4]) <= 9.26
        ]
    found = traffic.close_encounters(spark, data)
    assert_same(found.collect(), expected, found.columns, digits=6)


def test_traffic_tiles(spark, small_dir, model):
    def tile(lat, lon, z):
        n, angle = 1 << z, math.radians(lat)
        x, y = n * (lon + 180) / 360, n * (1 - math.log(math.tan(angle) + 1 / math.cos(angle)) / math.pi) / 2
        return tuple(min(max(math.floor(v), 0), n - 1) for v in (x, y))

    count, seen = collections.Counter(), collections.defaultdict(set)
    for r in model["accepted"]:
        for z in range(11):
            key = (z, *tile(*r["position"], z))
            count[key] += 1
            seen[key].add(r["reg_number"])
    found = traffic.traffic_tiles(spark, small_dir)
    assert {tuple(r) for r in found.collect()} == {(*k, n, len(seen[k])) for k, n in count.items()}


def test_tiles_at_the_edges_of_the_map(spark):
    places = spark.createDataFrame([("n", 90.0, -180.0), ("s", -90.0, 180.0), ("m", 0.0, 0.0)], "k string, lat double, lon double")
    found = {(r.zoom, r.tile_x, r.tile_y) for r in tile_counts(places, "k", 3).collect()}
    assert found == {(0, 0, 0)} | {(z, *t) for z in (1, 2, 3) for n in [1 << z] for t in ((0, 0), (n - 1, n - 1), (n // 2, n // 2))}


def test_range_without_speeds(spark):
    rows = spark.createDataFrame([(-1, "T", "a", None)], "updated bigint, type string, reg_number string, speed int")
    found = figures.range_figures(figures.hourly_summaries(rows)).collect()
    assert [tuple(r) for r in found] == [(-86_400, 0, "T", 1, 1, None, None)]


def test_reports_keep_the_airport_details_of_their_time(spark):
    """Made-up airport list with corrected codes; reports arrive around the starts of the versions."""
    airports = spark.createDataFrame(
        [(1, "AAA", "X", "Old", "1", "1"), (2, "BBB", "X", "B", "2", "2"), (3, "AAA", "Y", "Bad", "?", "1"), (4, "AAA", "", None, "3", "3"),
         (5, "AAA", "X", "New", "4", "4"), (6, None, "X", "No code", "4", "4")],
        "row_no bigint, iata string, country_code string, Name string, lat string, lon string",
    )
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    versions = airport_versions(airports, start)
    day = lambda n: dt.datetime(2026, 3, 1 + n)
    assert {tuple(r) for r in versions.select("iata", "Name", "valid_from", "valid_to").collect()} == {
        ("AAA", "Old", None, day(1)), ("AAA", None, day(1), day(2)), ("AAA", "New", day(2), None), ("BBB", "B", None, None)
    }
    from contrail.operators.enrich import enrich

    times = [dt.datetime(1999, 1, 1), day(1) - dt.timedelta(microseconds=1), day(1), day(2) - dt.timedelta(seconds=1), day(2), day(9)]
    rows = spark.createDataFrame([(t, "AAA", "BBB", "123456", (0.0, 0.0)) for t in times],
                                 "at timestamp, dep_iata string, arr_iata string, hex string, position struct<lat: double, lon: double>")
    found = enrich(rows, versions, as_of="at").orderBy("at").collect()
    assert [(r.Departure, r.type, r.dep_pos.lat) for r in found] == (
        [("Old", "Domestic", 1.0)] * 2 + [(None, "Unknown", 3.0)] * 2 + [("New", "Domestic", 4.0)] * 2
    )


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_one_edit_pairs_match_brute_force(spark):
    rng = random.Random(1)
    words = sorted({"".join(rng.choice("abé") for _ in range(rng.randrange(5))) for _ in range(120)})
    left, right = (spark.createDataFrame([(w, w) for w in words], f"{side} string, text string") for side in ("l", "r"))
    found = {tuple(r) for r in one_edit_pairs(left, right).select("l", "r", "edits").collect()}
    assert found == {(a, b, _edits(a, b)) for a in words for b in words if _edits(a, b) <= 1}


def _profile(records):
    found = {}

    def enter(source, seen, prefix, value):
        for key, v in value.items():
            kind = ("null" if v is None else "boolean" if isinstance(v, bool) else "text" if isinstance(v, str) else "array" if isinstance(v, list)
                    else "object" if isinstance(v, dict) else "integer" if v.is_int else "decimal")
            n, first, last = found.get((source, prefix + key, kind), (0, seen, seen))
            found[source, prefix + key, kind] = (n + 1, min(first, seen), max(last, seen))
            if kind == "object":
                enter(source, seen, prefix + key + ".", v)

    for source, seen, value in records:
        enter(source, seen, "", value)
    return {(*k, *v) for k, v in found.items()}
