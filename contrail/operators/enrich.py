"""Enrichment: clean the transponder code, drop reports without a position,
look up the departure and arrival airports and classify the flight.

The airport dimension is joined twice, once per role, as a left equi-join on
the exact code: the report count never changes, a null code never matches,
and the dimension's one-row-per-code guarantee keeps it many-to-one. Both
joins project the same columns, so the broadcast is built once and reused.
Works unchanged on a streaming left side (stream-static join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import clean_hex, flight_type, point, position_present, zero_point
from contrail.operators.joins import broadcast_if_small

_ROLE_COLUMNS = ("_k", "_cc", "_name", "_pos")


def airport_lookup(dim: DataFrame, dated: bool = False) -> DataFrame:
    """The dimension reduced to what a lookup needs: code, country, name, point, and for dated rows when they are valid."""
    return dim.select(
        *(["valid_from", "valid_to"] if dated else []),
        F.col("iata").alias("_k"),
        F.col("country_code").alias("_cc"),
        F.col("Name").alias("_name"),
        point("lat", "lon").alias("_pos"),
    )


def join_airports(
    reports: DataFrame, dim: DataFrame, how: str = "left", dim_bound: DataFrame | None = None, as_of: str | None = None
) -> DataFrame:
    """Attach ``_dep_*`` / ``_arr_*`` lookup columns for ``dep_iata`` and ``arr_iata``.

    Both roles join the very same lookup DataFrame under two aliases, so the
    plans of the two broadcast sides are identical and Spark builds and
    ships the broadcast once (a reused exchange). ``dim_bound`` is a table
    with at least as many rows as ``dim``, used for the broadcast size check.

    With ``as_of``, a time column of the reports, ``dim`` holds dated versions
    (``valid_from`` to ``valid_to``, null for unbounded) and each report meets the
    one valid at its time; a version's start belongs to it, its end does not.
    """
    lookup = broadcast_if_small(airport_lookup(dim, as_of is not None), bound=dim_bound)

    def found(role: str) -> Column:
        same = F.col(f"{role}_iata") == F.col(f"_{role}._k")
        if as_of is None:
            return same
        begun = F.coalesce(F.col(f"_{role}.valid_from") <= F.col(as_of), F.lit(True))
        return same & begun & F.coalesce(F.col(as_of) < F.col(f"_{role}.valid_to"), F.lit(True))

    joined = reports.join(lookup.alias("_dep"), found("dep"), how).join(lookup.alias("_arr"), found("arr"), how)
    keep = [F.col(c) for c in reports.columns]
    roles = [F.col(f"_{role}.{c}").alias(f"_{role}{c}") for role in ("dep", "arr") for c in _ROLE_COLUMNS]
    return joined.select(*keep, *roles)


def enrich(
    reports: DataFrame, dim: DataFrame, on_missing: str = "zero", dim_bound: DataFrame | None = None, as_of: str | None = None
) -> DataFrame:
    """Enrich typed reports; other columns are carried unchanged.

    ``on_missing="zero"`` places an unknown airport at (0, 0) with a null name
    and keeps the report; ``"drop"`` drops reports with an unknown airport.
    ``as_of`` looks airports up as they were at that time (``join_airports``).
    """
    if on_missing not in ("zero", "drop"):
        raise ValueError("on_missing must be 'zero' or 'drop'")
    keep = reports.columns
    cleaned = reports.withColumn("hex", clean_hex("hex")).where(position_present("position"))
    joined = join_airports(cleaned, dim, "left" if on_missing == "zero" else "inner", dim_bound, as_of)
    return joined.select(
        *keep,
        flight_type("_dep_cc", "_arr_cc").alias("type"),
        F.coalesce(F.col("_dep_pos"), zero_point()).alias("dep_pos"),
        F.coalesce(F.col("_arr_pos"), zero_point()).alias("arr_pos"),
        F.col("_dep_name").alias("Departure"),
        F.col("_arr_name").alias("Arrival"),
    )
