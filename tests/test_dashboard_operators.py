"""Generic search and map-grid operators on small made-up state rows."""

from __future__ import annotations

from contrail.plans.dashboard import grid_counts, search


def _state(spark):
    # Made-up current-state rows: positions either side of the antimeridian, a NaN altitude, a null status.
    rows = [
        ("R1", (10.0, 179.0), float("nan"), 800, "en-route", "International"),
        ("R2", (10.5, -179.0), 10000.0, 900, "landed", "International"),
        ("R3", (-49.0, 151.0), 9000.0, 700, None, "International"),
        ("R4", (0.0, 0.0), 12000.0, 950, "en-route", "Domestic"),
        ("R5", (60.0, 170.0), 11000.0, 951, "en-route", "International"),
    ]
    return spark.createDataFrame(
        rows, "reg_number string, position struct<lat: double, lon: double>, alt float, speed int, status string, type string"
    )


def test_search_terms_and_ranges(spark):
    out = search(
        _state(spark),
        terms={"type": ["International"], "status": ["en-route", "landed"]},
        ranges={"alt": (9000, 12000), "speed": (700, 950)},
    )
    assert sorted(r.reg_number for r in out.collect()) == ["R2"]


def test_grid_inside_and_across_the_antimeridian(spark):
    across = {(r.cell_lat, r.cell_lon): r.aircraft for r in grid_counts(_state(spark), "position", -50, 50, 150, -150, 2.0).collect()}
    assert across == {(5, 89): 1, (5, -90): 1, (-25, 75): 1}
    inside = {(r.cell_lat, r.cell_lon): r.aircraft for r in grid_counts(_state(spark), "position", -1, 1, -1, 1, 2.0).collect()}
    assert inside == {(0, 0): 1}
