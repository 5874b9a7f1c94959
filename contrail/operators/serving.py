"""Conforming enriched reports to the stored types of the state table.

A row is refused when its key is null or any of its three points is invalid
(latitude outside -90..90, longitude outside -180..180, or NaN); the first
reason that applies is kept. Accepted rows narrow ``alt`` and ``dir`` to FLOAT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import point_is_valid


def serving_reason() -> Column:
    return (
        F.when(F.col("reg_number").isNull(), F.lit("null_key"))
        .when(~point_is_valid("position"), F.lit("bad_position"))
        .when(~point_is_valid("dep_pos"), F.lit("bad_dep_pos"))
        .when(~point_is_valid("arr_pos"), F.lit("bad_arr_pos"))
    )


def narrow_to_serving(df: DataFrame) -> DataFrame:
    return df.withColumn("alt", F.col("alt").cast("float")).withColumn("dir", F.col("dir").cast("float"))


def with_serving_reason(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("reason", serving_reason())


def serving_conform(enriched: DataFrame) -> DataFrame:
    """Rows the state table accepts, with ``alt`` / ``dir`` as FLOAT."""
    return narrow_to_serving(enriched.where(serving_reason().isNull()))


def serving_rejects(enriched: DataFrame, id_columns: list[str]) -> DataFrame:
    """Rows the state table refuses, with the key and the reason."""
    return with_serving_reason(enriched).where(F.col("reason").isNotNull()).select(
        *id_columns, "reg_number", "reason"
    )
