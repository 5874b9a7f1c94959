"""Latest row per key: the whole row last in a given order.

Expressed as ``max_by`` of the row struct over the order struct, which Spark
plans as a partial aggregate before the shuffle and a final one after it:
each task sends at most one row per key, so a key that holds a third of all
rows costs no more shuffle than any other. A null field inside the order
struct sorts before every value; ties must not exist, so orders end with a
unique column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[str], columns: list[str], keep_order_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, projected to ``columns``.

    Rows with a null key form one group like any other; filter them first if
    they must not count. With ``keep_order_as`` the winning order struct is
    kept in that column, which lets later merges stay order-aware.
    """
    order_struct = F.struct(*[F.col(c) for c in order])
    payload = [F.col(c) for c in columns if c != key]
    if keep_order_as:
        kept = F.col(order[0]) if len(order) == 1 else order_struct
        payload.append(kept.alias(keep_order_as))
    agg = df.groupBy(key).agg(F.max_by(F.struct(*payload), order_struct).alias("_row"))
    out = [F.col(key)] + [F.col("_row").getField(c).alias(c) for c in columns if c != key]
    if keep_order_as:
        out.append(F.col("_row").getField(keep_order_as).alias(keep_order_as))
    return agg.select(*out).select(*columns, *([keep_order_as] if keep_order_as else []))
