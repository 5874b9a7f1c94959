"""Positions played back between reports, and repaired messages, against plain Python."""

from __future__ import annotations

import collections
import json
import math
import random

import model as M
import pytest
from helpers import assert_same
from pyspark.sql import functions as F

from contrail.operators.playback import regular_positions
from contrail.plans import playback, recovery
from contrail.schemas import REPORT_COLUMNS
from contrail.sources.messages import report_fields, with_decode


def _unit(p):
    lat, lon = map(math.radians, p)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def _between(a, b, share):
    """Turn from a towards b in the plane of the two, by a share of the angle between them."""
    u, v = _unit(a), _unit(b)
    dot = sum(x * y for x, y in zip(u, v))
    side = [y - dot * x for x, y in zip(u, v)]
    length = math.sqrt(sum(x * x for x in side))
    if length < 1e-15:
        return a
    angle = share * math.atan2(length, dot)
    x, y, z = (math.cos(angle) * p + math.sin(angle) * q / length for p, q in zip(u, side))
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def _played_back(points):
    """``points``: key to {time: (lat, lon)}."""
    for key, track in points.items():
        times = sorted(track)
        yield from ((key, t, track[t], True) for t in times if t % 600 == 0)
        for a, b in zip(times, times[1:]):
            if b - a <= 3600:
                first = a - a % 600 + 600
                yield from ((key, t, _between(track[a], track[b], (t - a) / (b - a)), False) for t in range(first, b, 600))


def _near(found, expected):
    found = {(r[0], r[1]): (r[2], r[3]) for r in found}
    expected = {(k, t): (p, seen) for k, t, p, seen in expected}
    assert found.keys() == expected.keys()
    for place, (p, reported) in expected.items():
        assert found[place][1] == reported
        assert abs(found[place][0][1]) <= 180
        assert math.dist(_unit(found[place][0]), _unit(p)) < 1e-9


@pytest.mark.parametrize("busy_rows", [10_000, 20])
def test_positions_between_reports(spark, busy_rows):
    """Tracks over the antimeridian and the poles, standing aircraft, and times before 0 and at the ends of the range."""
    rng = random.Random(3)
    tracks = collections.defaultdict(dict)
    for key, (lat, lon) in {"A": (10, 179.5), "B": (89.5, 0), "C": (-89.9, 90), "D": (45, 7)}.items():
        at = -5000
        for _ in range(60):
            at += rng.choice([1, 60, 599, 600, 1800, 3600, 3601])
            where = (max(-90.0, min(90.0, lat + rng.uniform(-2, 2))), (lon + rng.uniform(-9, 9) + 180) % 360 - 180)
            tracks[key][at] = (45.0, 7.0) if key == "D" else where
    tracks["E"] = {-(2**63): (1.0, 1.0), 2**63 - 2: (1.0, 1.0), 2**63 - 1: (2.0, 1.0)}
    rows = [(k, t, p) for k, track in tracks.items() for t, p in track.items()]
    points = spark.createDataFrame(rows, "who string, t bigint, position struct<lat: double, lon: double>")
    found = regular_positions(points, "who", "t", 600, 3600, busy_rows).collect()
    _near(found, list(_played_back(tracks)))
    assert all(tuple(r.position) == (45.0, 7.0) for r in found if r.who == "D")


def test_map_playback_reads_the_reports_once(spark, tmp_path, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def seen(updated):
        read.add(1)
        return updated

    rows = [("A", t, (10.0, t / 1000), t, 0, t) for t in range(0, 3000, 300)]
    schema = "reg_number string, updated bigint, position struct<lat: double, lon: double>, msg_ts bigint, partition_id int, msg_offset bigint"
    reports = spark.createDataFrame(rows, schema).withColumn("updated", F.udf(seen, "bigint").asNondeterministic()("updated"))
    monkeypatch.setattr(playback.P, "conformed", lambda *_: reports)
    found = spark.read.parquet(playback.run_map_playback(spark, "", str(tmp_path / "frames"))).collect()
    assert sorted(r["at"] for r in found) == [0, 600, 1200, 1800, 2400]
    assert read.value == len(rows)


#: Made-up payloads, the repairs they need, the fields they then have, and why they still fail.
PAYLOADS = [
    ('{"hex":"ABCDEF","speed":12}', [], {"hex": "ABCDEF", "speed": 12}, None),
    (' [ {"speed":12} ] ', ["unwrapped"], {"speed": 12}, None),
    ('[{"speed":12},{"speed":13}]', [], {}, "not_object"),
    ("[[]]", [], {}, "not_object"),
    ("[]", [], {}, "not_object"),
    ("", [], {}, "empty"),
    (None, [], {}, "empty"),
    ('{"speed":12', [], {}, "not_object"),
    ('{"HEX":"ABCDEF","Reg_Number":"X"}', ["key_case"], {"hex": "ABCDEF", "reg_number": "X"}, None),
    ('{"HEX":"A","Hex":"B"}', [], {}, None),
    ('{"HEX":"A","hex":null}', [], {}, None),
    (r'{"status":"say \"HEX\": 1","HEX":"A"}', ["key_case"], {"status": 'say "HEX": 1', "hex": "A"}, None),
    ('{"Position":{"lat":1,"lon":2}}', ["key_case"], {"position": (1.0, 2.0)}, None),
    ('{"lat":1.5,"lng":-2,"position":null}', ["flat_position"], {"position": (1.5, -2.0)}, None),
    ('{"lat":NaN,"lng":2}', ["flat_position"], {"position": (math.nan, 2.0)}, None),
    ('{"lat":null,"lng":2}', [], {}, None),
    ('{"lat":1,"lng":2,"position":{"lat":3,"lon":4}}', [], {"position": (3.0, 4.0)}, None),
    ('{"lat":"51.5","lng":2}', ["flat_position", "text_number"], {"position": (51.5, 2.0)}, None),
    ('{"lat":"n/a","lng":2}', ["flat_position"], {"position": (None, 2.0)}, "bad_field"),
    ('{"position":{"lat":" +1.2e1 ","lon":2}}', ["text_number"], {"position": (12.0, 2.0)}, None),
    ('{"position":{"lat":"51,2","lon":"7"}}', ["text_number"], {"position": (None, 7.0)}, "bad_field"),
    ('{"speed":" 0420","alt":"1.2e4","v_speed":"-3","updated":"3000000000","hex":007}', [], {}, "not_object"),
    ('{"speed":" 0420","alt":"1.2e4","v_speed":"-3","updated":"3000000000","hex":1.50}', ["text_number"],
     {"speed": 420, "alt": 12000.0, "v_speed": -3, "updated": 3000000000, "hex": "1.50"}, None),
    ('{"speed":"12.0","alt":1}', [], {"alt": 1.0}, "bad_field"),
    ('{"speed":"3000000000"}', [], {}, "bad_field"),
    ('{"speed":"","dir":"5"}', ["text_number"], {"dir": 5.0}, "bad_field"),
    ('{"note":{"speed":"12"},"speed":3}', [], {"speed": 3}, None),
    ('[{"SPEED":"12","lat":"1","lng":2}]', ["unwrapped", "key_case", "flat_position", "text_number"], {"speed": 12, "position": (1.0, 2.0)}, None),
]


def test_repairs(spark):
    rows = [(k, None if text is None else text.encode()) for k, (text, *_) in enumerate(PAYLOADS)]
    fixed = recovery.repair_messages(spark.createDataFrame(rows, "msg_offset bigint, payload binary"))
    found = with_decode(fixed).select("msg_offset", "repairs", "reason", *report_fields()).collect()
    blank = dict.fromkeys(REPORT_COLUMNS)
    expected = [{"msg_offset": k, "repairs": kinds, "reason": why, **blank, **fields} for k, (_, kinds, fields, why) in enumerate(PAYLOADS)]
    for row, want in zip(sorted(found), expected, strict=True):
        assert_same([row], [want], list(want))


def test_recovered_messages_need_no_repair(spark, odd_dir, scratch):
    out = recovery.run_message_recovery(spark, odd_dir, scratch)
    repaired = spark.read.parquet(out["repaired"])
    published = spark.read.parquet(out["messages"])
    assert repaired.count() == published.count() > 0
    assert repaired.where("size(repairs) = 0").isEmpty()
    again = recovery.repair_messages(published.selectExpr("msg_offset", "cast(value AS binary) AS payload"))
    assert again.where("size(repairs) > 0").isEmpty()
    assert with_decode(again).where("reason IS NOT NULL").isEmpty()
    flat = sum(
        isinstance(r, dict) and r.get("position") is None and r.get("lat") is not None and r.get("lng") is not None
        for r in map(_loaded, spark.read.parquet(f"{odd_dir}/flight_messages.parquet").toPandas()["payload"])
    )
    assert repaired.where("array_contains(repairs, 'flat_position')").count() == flat


def _loaded(payload):
    try:
        found = json.loads((payload or b"").decode(errors="replace"))
    except ValueError:
        return None
    return found[0] if isinstance(found, list) and len(found) == 1 else found
