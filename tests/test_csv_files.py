"""Reading airport and flight CSV files by header name."""

from __future__ import annotations

import os

import pytest

from contrail.sources.airports import airport_dimension, read_airport_csv
from contrail.sources.kafka import as_landed_messages

HEADER = ("hex,reg_number,flag,lat,lng,alt,dir,speed,flight_number,flight_icao,flight_iata,dep_icao,dep_iata,"
          "arr_icao,arr_iata,airline_icao,airline_iata,aircraft_icao,status")


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_airport_csv(spark, scratch):
    # Made-up airport list: a repeated code, country NA, a blank latitude.
    text = "\n".join([
        "iata,icao,Name,country_code,lat,lon",
        "AAA,XAAA,Old Alpha,NA,10,20",
        "BBB,XBBB,Bravo,US,,21",
        'AAA,XAAA,"Alpha, New",NA,10.5,20.5',
    ]) + "\n"
    path = _write(f"{scratch}/air", "airports.csv", text)
    dim = {r.iata: r for r in airport_dimension(read_airport_csv(spark, path)).collect()}
    assert set(dim) == {"AAA"}
    assert dim["AAA"].Name == "Alpha, New" and dim["AAA"].country_code == "NA"


def test_later_airport_file_wins_whatever_its_size(spark, scratch):
    # Made-up lists; Spark reads the larger file first.
    header = "iata,icao,Name,country_code,lat,lon\n"
    _write(f"{scratch}/airs", "2026-01.csv", header + "AAA,XAAA,Old,US,10,20\n")
    _write(f"{scratch}/airs", "2026-02.csv", header + "AAA,XAAA,New,US,10,20\n" + "BBB,XBBB,Bravo,US,1,2\n" * 50)
    rows = read_airport_csv(spark, f"{scratch}/airs")
    assert {r.iata: r.Name for r in airport_dimension(rows).collect()} == {"AAA": "New", "BBB": "Bravo"}
    _write(f"{scratch}/airs", "2026-03.csv", header + "AAA,XAAA,Newest,US,10,20\n")
    rows = read_airport_csv(spark, f"{scratch}/airs")
    assert {r.iata: r.Name for r in airport_dimension(rows).collect()} == {"AAA": "Newest", "BBB": "Bravo"}


def test_kafka_rows_map_to_landed_columns(spark):
    rows = spark.createDataFrame(
        [(b"k", b'{"hex": "ABCDEF"}', "flight", 3, 17, None)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    out = as_landed_messages(rows)
    assert out.columns == ["partition_id", "msg_offset", "msg_ts", "topic", "payload"]


def _as_files(data_dir: str, folder: str, files: int) -> None:
    """The landed flight lines as CSV files whose headers have their own order and other columns; sizes differ much."""
    import csv

    import pyarrow.parquet as pq

    from contrail.schemas import CSV_CELLS

    rows = pq.read_table(f"{data_dir}/flight_csv.parquet").sort_by("line_id").to_pylist()
    os.makedirs(folder)
    cuts = [0, *[len(rows) * (k + 1) ** 2 // (files + 1) ** 2 for k in range(files - 1)], len(rows)]
    for k in range(files):
        shift = 7 * k % len(CSV_CELLS)
        header = [*CSV_CELLS[shift:], *["other, column"] * (k % 3), *CSV_CELLS[:shift]]
        with open(f"{folder}/{k:03}.csv", "w", encoding="utf-8", newline="") as f:
            out = csv.writer(f)
            out.writerow(header)
            out.writerows([[r.get(c, "x") for c in header] for r in rows[cuts[k] : cuts[k + 1]]])
        os.utime(f"{folder}/{k:03}.csv", (1_700_000_000 + 10 * k,) * 2)
