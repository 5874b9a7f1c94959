"""Pairs of moving points that came close to each other in space and time.

Points lie in cells of a grid over the unit sphere and over time, several times
as wide as the largest distance. Each point stands in its own cell and also
probes the cells within reach, two in each direction at most and mostly one, so
every close pair meets in exactly one cell, across the antimeridian and at the
poles too. Cells with many points, such as the approach to a hub, are cut into
parts that different tasks compare with the same probes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import haversine_km
from contrail.operators.geo import chord_for_km, unit_vector

#: Points of one cell that one task compares with the cell's probes.
BUSY_CELL = 2_000
#: Width of a cell in largest distances. Wider cells take fewer probes, but more comparisons.
WIDTH = 4


def close_pairs(
    points: DataFrame, key: str, time_col: str, km: float, seconds: int, condition: Column, busy_cell: int = BUSY_CELL
) -> DataFrame:
    """All pairs of points at most ``km`` and ``seconds`` apart that meet ``condition``.

    ``points`` has ``key``, ``time_col`` (whole seconds), ``lat``, ``lon`` and other
    columns. It is read three times, so it should be stored. Both rows of a pair
    come back as the structs ``a`` and ``b``, with ``distance_km``; ``condition`` may
    use them. The key of ``a`` is the smaller one, so rows with equal keys never pair.
    """
    reach = chord_for_km(km) * (1 + 1e-9) + 1e-12
    places = unit_vector(F.col("lat"), F.col("lon"))
    row = F.struct(*[F.col(c) for c in points.columns])

    def slot(at: Column) -> Column:
        return F.floor(at / (WIDTH * reach))

    def period(at: Column) -> Column:
        return (at - F.pmod(at, F.lit(WIDTH * seconds))).cast("decimal(22,0)")

    def probed(chosen: list[Column], choices: list[Column]) -> Column:
        """The hashes of all cells that take one value from each of ``choices``."""
        if not choices:
            return F.array(F.xxhash64(*chosen))
        return F.flatten(F.transform(choices[0], lambda value: probed([*chosen, value], choices[1:])))

    when = F.col(time_col).cast("decimal(20,0)")
    own = points.select(row.alias("a"), F.xxhash64(*[slot(at) for at in places], period(when)).alias("_cell"))
    # At most one cell for every ``busy_cell`` points is busy, so each task can hold the list and the probes stay where they are.
    busy = own.groupBy("_cell").count().where(F.col("count") > busy_cell)
    busy = F.broadcast(busy.select("_cell", F.ceil(F.col("count") / busy_cell).cast("int").alias("_parts")))

    within = [F.array_distinct(F.array(slot(at - reach), slot(at + reach))) for at in places]
    within.append(F.array_distinct(F.array(period(when - seconds), period(when + seconds))))
    # Cells whose hashes collide are probed once, so no pair meets twice.
    probes = points.select(row.alias("b"), F.explode(F.array_distinct(probed([], within))).alias("_cell"))

    parts = F.coalesce("_parts", F.lit(1))
    own = own.join(busy, "_cell", "left").withColumn("_part", F.pmod(F.xxhash64("a"), parts).cast("int")).drop("_parts")
    probes = probes.join(busy, "_cell", "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")

    apart = F.abs(F.col(f"a.{time_col}").cast("decimal(20,0)") - F.col(f"b.{time_col}").cast("decimal(20,0)"))
    near = (F.col(f"a.{key}") < F.col(f"b.{key}")) & (apart <= seconds) & condition
    distance = haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    met = own.join(probes, ["_cell", "_part"]).where(near)
    return met.select("a", "b", distance.alias("distance_km")).where(F.col("distance_km") <= km)
