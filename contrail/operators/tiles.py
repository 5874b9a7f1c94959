"""Counts per tile of a web map, for all zoom levels at once.

A tile's number at one zoom level is half that of the next level, rounded down,
so the deepest level names them all. Points are first reduced to one row for each
deepest tile and key; only these few rows are copied to the other levels.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tile_x(lon: Column, zoom: int) -> Column:
    """Column of the tile at a longitude; 180 degrees lies in the last one."""
    n = 1 << zoom
    return F.least(F.greatest(F.floor(n * (lon + 180.0) / 360.0), F.lit(0)), F.lit(n - 1)).cast("bigint")


def tile_y(lat: Column, zoom: int) -> Column:
    """Row of the tile at a latitude in the Mercator projection; the poles lie in the first and last one."""
    n = 1 << zoom
    angle = F.radians(lat)
    row = F.floor(n * (1.0 - F.ln(F.tan(angle) + 1.0 / F.cos(angle)) / math.pi) / 2.0)
    # At the south pole the logarithm's argument can reach 0, where it has no value.
    return F.least(F.greatest(F.coalesce(row, F.lit(n - 1)), F.lit(0)), F.lit(n - 1)).cast("bigint")


def tile_counts(points: DataFrame, key: str, deepest: int) -> DataFrame:
    """Rows and distinct keys per tile of every zoom level from 0 to ``deepest``.

    ``points`` has ``key``, ``lat`` and ``lon``. Returns ``zoom``, ``tile_x``,
    ``tile_y``, ``reports`` and ``keys``. Each step is summed map-side, so neither
    the one tile of level 0 nor a busy key gathers in one task.
    """
    placed = points.select(tile_x(F.col("lon"), deepest).alias("x"), tile_y(F.col("lat"), deepest).alias("y"), key)
    seen = placed.groupBy("x", "y", key).agg(F.count("*").alias("n"))
    levels = seen.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    up = F.lit(deepest) - F.col("zoom")
    above = [F.call_function("shiftright", F.col(c), up).alias(f"tile_{c}") for c in ("x", "y")]
    by_key = levels.select("zoom", *above, key, "n").groupBy("zoom", "tile_x", "tile_y", key).agg(F.sum("n").alias("n"))
    return by_key.groupBy("zoom", "tile_x", "tile_y").agg(F.sum("n").alias("reports"), F.count(key).alias("keys"))
