"""Enrichment, serving checks and the current-state rules, on tables built here and on landed data."""

from __future__ import annotations

import struct

import model as M
import pytest
from pyspark.sql import functions as F

from contrail.operators.enrich import enrich
from contrail.operators.serving import serving_conform, serving_rejects
from contrail.schemas import REPORT_SCHEMA
from contrail.sources.airports import airport_dimension, airport_rejects


@pytest.fixture(scope="module")
def airports(spark):
    # Made-up airport list: repeated codes, a blank latitude, country NA, a lower-case code.
    rows = [
        (1, "AAA", "X", "Alpha", "10.0", "20.0"),
        (2, "BBB", "X", "Bravo", " 11.5", "21"),
        (3, "CCC", "Y", "Charlie", "12", "22"),
        (4, "DDD", None, "Delta", "13", "23"),
        (5, "EEE", "", "Echo", "14", "24"),
        (6, None, "X", "Nameless", "15", "25"),
        (7, "AAA", "X", "Alpha New", "10.5", "20.5"),
        (8, "BBB", "X", "Bravo Broken", "", "21"),
        (9, "FFF", "NA", "Foxtrot", "1.2e1", "N/A"),
        (10, "aaa", "Z", "lower", "1", "1"),
    ]
    return spark.createDataFrame(rows, "row_no bigint, iata string, country_code string, Name string, lat string, lon string")


def test_airport_dimension_keeps_last_usable_row(airports):
    dim = {r.iata: r for r in airport_dimension(airports).collect()}
    assert set(dim) == {"AAA", "BBB", "CCC", "DDD", "EEE", "aaa"}
    assert dim["AAA"].Name == "Alpha New" and dim["AAA"].lat == 10.5
    assert dim["BBB"].Name == "Bravo" and dim["BBB"].lat == 11.5


def test_airport_rejects_reasons(airports):
    got = {r.row_no: r.reason for r in airport_rejects(airports).collect()}
    assert got == {8: "bad_lat", 9: "bad_lon"}


def _reports(spark, rows):
    """Made-up reports: each row's given fields over a default position and registration."""
    full = []
    for i, r in enumerate(rows):
        base = dict.fromkeys(REPORT_SCHEMA.names)
        base.update({"position": (1.0, 2.0), "reg_number": f"R{i}"})
        base.update(r)
        full.append(tuple(base[c] for c in REPORT_SCHEMA.names))
    return spark.createDataFrame(full, REPORT_SCHEMA)


def test_flight_type_and_lookups(spark, airports):
    dim = airport_dimension(airports)
    cases = [
        ({"dep_iata": "AAA", "arr_iata": "BBB"}, "Domestic"),
        ({"dep_iata": "AAA", "arr_iata": "AAA"}, "Domestic"),
        ({"dep_iata": "AAA", "arr_iata": "CCC"}, "International"),
        ({"dep_iata": "AAA", "arr_iata": "DDD"}, "Unknown"),
        ({"dep_iata": "EEE", "arr_iata": "EEE"}, "Unknown"),
        ({"dep_iata": "AAA", "arr_iata": "ZZZ"}, "Unknown"),
        ({"dep_iata": None, "arr_iata": "AAA"}, "Unknown"),
        ({"dep_iata": "aaa", "arr_iata": "AAA"}, "International"),
    ]
    out = enrich(_reports(spark, [c for c, _ in cases]), dim).orderBy("reg_number").collect()
    assert [r.type for r in out] == [t for _, t in cases]
    zzz = out[5]
    assert (zzz.arr_pos.lat, zzz.arr_pos.lon) == (0.0, 0.0) and zzz.Arrival is None and zzz.Departure == "Alpha New"
    assert out[6].Departure is None and (out[6].dep_pos.lat, out[6].dep_pos.lon) == (0.0, 0.0)


def test_flight_type_is_symmetric(spark, airports):
    dim = airport_dimension(airports)
    codes = ["AAA", "BBB", "CCC", "DDD", "EEE", "ZZZ", "aaa", None]
    pairs = [{"dep_iata": a, "arr_iata": b} for a in codes for b in codes]
    out = {(r.dep_iata, r.arr_iata): r.type for r in enrich(_reports(spark, pairs), dim).collect()}
    assert all(out[(a, b)] == out[(b, a)] for a, b in out)


def test_hex_cleaning_and_position_filter(spark, airports):
    dim = airport_dimension(airports)
    rows = [
        {"hex": "4CA1FA"}, {"hex": "ZZZZZZ"}, {"hex": "AB CD "}, {"hex": "ABC12"}, {"hex": "ABC1234"},
        {"position": None}, {"position": (None, 1.0)}, {"position": (0.0, 0.0)},
    ]
    out = {r.reg_number: r.hex for r in enrich(_reports(spark, rows), dim).collect()}
    assert out == {"R0": "4CA1FA", "R1": "ZZZZZZ", "R2": "AB CD ", "R3": None, "R4": None, "R7": None}


def test_strict_enrichment_drops_unknown_airports(spark, airports):
    dim = airport_dimension(airports)
    rows = [{"dep_iata": "AAA", "arr_iata": "BBB"}, {"dep_iata": "AAA", "arr_iata": "ZZZ"}, {"dep_iata": None, "arr_iata": "AAA"}]
    out = enrich(_reports(spark, rows), dim, on_missing="drop").collect()
    assert [r.reg_number for r in out] == ["R0"]


def test_serving_rejects_first_reason(spark, airports):
    dim = airport_dimension(airports)
    rows = [
        {"reg_number": None, "position": (95.0, 0.0)},
        {"position": (95.0, 0.0)},
        {"position": (float("nan"), 0.0)},
        {"position": (0.0, 200.25)},
        {"position": (90.0, -180.0), "dep_iata": "AAA", "arr_iata": "BBB"},
    ]
    df = enrich(_reports(spark, rows), dim).withColumn("msg_offset", F.monotonically_increasing_id())
    got = sorted((r.reg_number or "", r.reason) for r in serving_rejects(df, ["msg_offset"]).collect())
    assert got == [("", "null_key"), ("R1", "bad_position"), ("R2", "bad_position"), ("R3", "bad_position")]
    kept = serving_conform(df).collect()
    assert [r.reg_number for r in kept] == ["R4"]
    assert dict(serving_conform(df).dtypes)["alt"] == "float"


def _f32(x):
    return None if x is None else struct.unpack("f", struct.pack("f", x))[0]
