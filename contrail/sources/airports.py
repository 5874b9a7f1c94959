"""The airport dimension.

The airport list arrives as text. Coordinates must be finite decimal numbers
after trimming; rows that fail are set aside before duplicates are resolved,
so a later unusable row never hides an earlier good one. Of the usable rows,
the last in the file wins for each exact IATA code. The result has one row per
code and a fixed, small size, which is what lets it be broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.columns import decimal_text


def read_airport_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headered airport CSV files as text, adding ``row_no`` in the order of file names and lines.

    Spark deals files to tasks by size, so the order of the files comes from
    their names. Up to 1,023 files are read together.
    """
    raw = spark.read.option("header", True).option("enforceSchema", False).option("escape", '"').csv(path)
    names = sorted(name.rsplit("/", 1)[-1] for name in raw.inputFiles())
    if len(names) > 1023:
        raise ValueError("more than 1,023 airport files")
    file_no = F.array_position(F.lit(names), F.element_at(F.split("_metadata.file_path", "/"), -1))
    return raw.withColumn("row_no", F.shiftleft(file_no - 1, 53) + F.monotonically_increasing_id())


def _typed(airports: DataFrame) -> DataFrame:
    return airports.select(
        "row_no", "iata", "country_code", "Name",
        decimal_text("lat", finite=True).alias("_lat"),
        decimal_text("lon", finite=True).alias("_lon"),
    )


def airport_rejects(airports: DataFrame) -> DataFrame:
    """Rows whose latitude or longitude is missing or not a finite number."""
    t = _typed(airports)
    reason = F.when(F.col("_lat").isNull(), F.lit("bad_lat")).when(F.col("_lon").isNull(), F.lit("bad_lon"))
    return t.select("row_no", "iata", reason.alias("reason")).where(F.col("reason").isNotNull())


def _usable(airports: DataFrame) -> DataFrame:
    return _typed(airports).where(F.col("iata").isNotNull() & F.col("_lat").isNotNull() & F.col("_lon").isNotNull())


def airport_versions(airports: DataFrame, first_correction: _dt.datetime) -> DataFrame:
    """Every usable row of each exact IATA code, with the time it was valid.

    The list is published once a day and corrects a code by a further row. So the
    first row of a code counts from the beginning of time (a null ``valid_from``),
    the second from ``first_correction`` plus one day, and each further one a day
    later. ``valid_to`` is the start of the next row, null for the last.
    """
    in_order = Window.partitionBy("iata").orderBy("row_no")
    start = F.timestamp_seconds(F.lit(int(first_correction.timestamp())))
    numbered = _usable(airports).withColumn("version_no", F.row_number().over(in_order))
    since = start + F.make_dt_interval(F.col("version_no") - 1)
    dated = numbered.withColumn("valid_from", F.when(F.col("version_no") > 1, since))
    return dated.select(
        "iata", "country_code", "Name", F.col("_lat").alias("lat"), F.col("_lon").alias("lon"), "row_no", "version_no",
        "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
    )


def airport_dimension(airports: DataFrame) -> DataFrame:
    """One usable row per exact IATA code, the last in the file."""
    latest = _usable(airports).groupBy("iata").agg(
        F.max_by(
            F.struct(
                "country_code", "Name", F.col("_lat").alias("lat"), F.col("_lon").alias("lon"), "row_no"
            ),
            F.col("row_no"),
        ).alias("_a")
    )
    return latest.select("iata", "_a.country_code", "_a.Name", "_a.lat", "_a.lon", "_a.row_no")
