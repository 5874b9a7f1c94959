"""Exact proximity joins on the sphere without pairing everything with everything.

Points are placed in a 3-D grid over unit vectors: a cube of side ``s`` in
chord length. A point is compared only with points in its own and the 26
neighbouring cubes, which are guaranteed to contain everything within chord
distance ``s``. Chord distance grows with great-circle distance, so the
guarantee is exact everywhere, across the antimeridian and at the poles.

Nearest-neighbour search repeats this with doubling cube sizes; each round
only handles the points the previous rounds could not settle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import EARTH_RADIUS_KM, haversine_km
from contrail.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from contrail.operators.lineage import cut_lineage

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def chord_for_km(km: float) -> float:
    """Unit-sphere chord length of a great-circle distance in km."""
    angle = min(km / EARTH_RADIUS_KM, math.pi)
    return 2.0 * math.sin(angle / 2.0)


def km_for_chord(chord: float) -> float:
    return 2.0 * EARTH_RADIUS_KM * math.asin(min(chord / 2.0, 1.0))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def _cell(lat: Column, lon: Column, size: float) -> Column:
    x, y, z = unit_vector(lat, lon)
    return F.struct(
        F.floor(x / size).alias("cx"), F.floor(y / size).alias("cy"), F.floor(z / size).alias("cz")
    )


def _neighbour_cells(lat: Column, lon: Column, size: float) -> Column:
    c = _cell(lat, lon, size)
    return F.array(
        *[
            F.struct(
                (c.getField("cx") + dx).alias("cx"), (c.getField("cy") + dy).alias("cy"), (c.getField("cz") + dz).alias("cz")
            )
            for dx, dy, dz in _OFFSETS
        ]
    )


def pairs_within(
    left: DataFrame, right: DataFrame, km: float, right_bound: DataFrame | None = None, left_bound: DataFrame | None = None
) -> DataFrame:
    """All (left, right) pairs at most ``km`` apart, with ``distance_km``.

    Both sides carry ``lat`` and ``lon`` columns plus their own columns, which
    must not clash; the result renames the coordinates to ``l_lat`` / ``l_lon``
    and ``r_lat`` / ``r_lon``. The right side is the indexed one: it is
    bucketed once, the left side probes its 27 neighbouring buckets.
    ``right_bound`` (a table with at least as many rows as ``right``) backs
    the broadcast size check. Where the left side is the small one, give
    ``left_bound`` instead: then the probes are broadcast and the right side stays in place.
    """
    size = chord_for_km(km) * (1 + 1e-9) + 1e-12
    l = left.withColumnRenamed("lat", "l_lat").withColumnRenamed("lon", "l_lon")
    r = right.withColumnRenamed("lat", "r_lat").withColumnRenamed("lon", "r_lon")
    probes = l.withColumn("_cell", F.explode(_neighbour_cells(F.col("l_lat"), F.col("l_lon"), size)))
    indexed = r.withColumn("_cell", _cell(F.col("r_lat"), F.col("r_lon"), size))
    if left_bound is None:
        indexed = broadcast_if_small(indexed, bound=right_bound)
    else:
        probes = broadcast_if_small(probes, MAX_BROADCAST_ROWS // len(_OFFSETS), left_bound)
    joined = probes.join(indexed, "_cell").drop("_cell")
    dist = haversine_km(F.col("l_lat"), F.col("l_lon"), F.col("r_lat"), F.col("r_lon"))
    return joined.withColumn("distance_km", dist).where(F.col("distance_km") <= km)


def nearest(left: DataFrame, left_key: str, right: DataFrame, right_key: str, start_km: float = 100.0) -> DataFrame:
    """For every left row, the nearest right row; ties to the smallest ``right_key``.

    Returns ``left_key``, ``right_key`` and ``distance_km``. A round with cube
    size ``s`` settles a left row when its best candidate lies within chord
    ``s``: nothing outside the 27 cubes can be closer. Unsettled rows go to
    the next round with twice the size; at size 2 every point is a candidate.
    Each round's inputs are checkpointed, so the plan does not grow with the
    number of rounds.
    """
    pending = cut_lineage(left.select(left_key, "lat", "lon"))
    right = cut_lineage(right.select(right_key, "lat", "lon"))
    size = chord_for_km(start_km)
    results = []
    while True:
        final = size >= 2.0
        cands = _candidates(pending, left_key, right, right_key, size)
        best = cands.groupBy(left_key).agg(
            F.min(F.struct(F.col("distance_km"), F.col(right_key))).alias("_b")
        ).select(left_key, F.col("_b").getField(right_key).alias(right_key), F.col("_b.distance_km").alias("distance_km"))
        if final:
            results.append(cut_lineage(best))
            break
        settled = cut_lineage(best.where(F.col("distance_km") <= F.lit(km_for_chord(size) * (1 - 1e-12))))
        results.append(settled)
        pending = cut_lineage(pending.join(settled.select(left_key), left_key, "left_anti"))
        if pending.isEmpty():
            break
        size *= 2.0
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def _candidates(pending: DataFrame, left_key: str, right: DataFrame, right_key: str, size: float) -> DataFrame:
    l = pending.select(left_key, F.col("lat").alias("l_lat"), F.col("lon").alias("l_lon"))
    r = right.select(right_key, F.col("lat").alias("r_lat"), F.col("lon").alias("r_lon"))
    if size >= 2.0:
        cells = F.array(F.struct(F.lit(0).cast("bigint").alias("cx"), F.lit(0).cast("bigint").alias("cy"), F.lit(0).cast("bigint").alias("cz")))
        probes = l.withColumn("_cell", F.explode(cells))
        indexed = broadcast_if_small(r.withColumn("_cell", cells.getItem(0)))
    else:
        probes = l.withColumn("_cell", F.explode(_neighbour_cells(F.col("l_lat"), F.col("l_lon"), size)))
        indexed = broadcast_if_small(r.withColumn("_cell", _cell(F.col("r_lat"), F.col("r_lon"), size)))
    joined = probes.join(indexed, "_cell")
    return joined.select(
        left_key, right_key, haversine_km(F.col("l_lat"), F.col("l_lon"), F.col("r_lat"), F.col("r_lon")).alias("distance_km")
    )
