"""Positions at regular times, filled in along great circles between reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import EARTH_RADIUS_KM, haversine_km
from contrail.operators.lineage import cut_lineage
from contrail.operators.sequences import BUSY_ROWS, consecutive_pairs, with_time_buckets


def point_between(a: Column, b: Column, share: Column) -> Column:
    """The point that divides the shorter great-circle arc from ``a`` to ``b`` at ``share`` of its length.

    Points are structs of ``lat`` and ``lon`` in degrees. Equal points give the same point. Any
    point may result between two that are exactly opposite.
    """
    angle = haversine_km(a["lat"], a["lon"], b["lat"], b["lon"]) / EARTH_RADIUS_KM
    from_a, from_b = F.sin((1 - share) * angle), F.sin(share * angle)

    def sides(p: Column) -> tuple[Column, Column, Column]:
        lat, lon = F.radians(p["lat"]), F.radians(p["lon"])
        return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)

    x, y, z = (from_a * p + from_b * q for p, q in zip(sides(a), sides(b), strict=True))
    lat, lon = F.degrees(F.atan2(z, F.sqrt(x * x + y * y))), F.degrees(F.atan2(y, x))
    return F.when((a == b) | (angle == 0), a).otherwise(F.struct(lat.alias("lat"), lon.alias("lon")))


def regular_positions(
    points: DataFrame, key: str, time_col: str, step: int, longest_gap: int, busy_rows: int = BUSY_ROWS
) -> DataFrame:
    """Where each key was at every multiple of ``step`` seconds.

    ``points`` has ``key``, ``time_col`` (whole seconds, no time twice for a key) and ``position``.
    Times between two points more than ``longest_gap`` seconds apart stay empty. Returns
    ``key``, ``at``, ``position`` and ``reported``, which tells points that were there from
    those filled in.
    """
    bucketed = cut_lineage(with_time_buckets(points, key, time_col, busy_rows=busy_rows))
    reported = bucketed.where(F.col(time_col) % step == 0).select(key, F.col(time_col).alias("at"), "position", F.lit(True).alias("reported"))
    start, end = F.col(f"prev.{time_col}"), F.col(f"cur.{time_col}")
    # Times at the ends of the number range have no successor, and null where a sum would leave it.
    following = F.try_add(start, F.lit(step) - F.pmod(start, F.lit(step)))
    pairs = consecutive_pairs(bucketed, key, "_bucket", [time_col], [time_col, "position"])
    between = (
        pairs.where(F.try_subtract(end, start) <= longest_gap)
        .withColumn("_next", following)
        .where(F.col("_next") < end)
        .withColumn("at", F.explode(F.sequence("_next", end - 1, F.lit(step).cast("bigint"))))
    )
    share = (F.col("at") - start) / (end - start)
    position = point_between(F.col("prev.position"), F.col("cur.position"), share)
    return reported.unionByName(between.select(key, "at", position.alias("position"), F.lit(False).alias("reported")))
