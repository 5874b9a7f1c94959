"""Queries that plain SQL can state, checked against DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest
from helpers import assert_same

from contrail.plans import dashboard, geo, quality
from contrail.plans.reference_sql import self_contained

TABLES = ["airports", "flight_state", "flight_messages", "flight_csv"]

QUERIES = {
    "state_search": dashboard.state_search,
    "metric_summary": dashboard.metric_summary,
    "geo_grid": dashboard.geo_grid,
    "route_counts": dashboard.route_counts,
    "airline_type_mix": dashboard.airline_type_mix,
    "airline_fleet_summary": dashboard.airline_fleet_summary,
    "facet_counts": dashboard.facet_counts,
    "airport_activity": dashboard.airport_activity,
    "country_flight_mix": dashboard.country_flight_mix,
    "distance_to_arrival": geo.distance_to_arrival,
    "landed_duplicates": quality.landed_duplicates,
    "csv_repeated_lines": quality.csv_repeated_lines,
    "nearest_airport": geo.nearest_airport,
    "aircraft_near_airports": geo.aircraft_near_airports,
    "arrivals_board": geo.arrivals_board,
}


def _duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    con = _duck(data_dir)
    cur = con.execute(self_contained(name))
    cols = [d[0] for d in cur.description]
    expected = [dict(zip(cols, row)) for row in cur.fetchall()]
    actual = QUERIES[name](spark, data_dir)
    assert [c.lower() for c in actual.columns] == [c.lower() for c in cols]
    got = [dict(zip(cols, r)) for r in actual.collect()]
    assert_same(got, expected, cols, digits=6)
