"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every task as a broadcast.
# The airport list holds a few thousand rows; this leaves room for growth
# while keeping the broadcast far below executor memory.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast only after checking the dimension's size.

    The check counts ``bound`` when given - a table known to have at least as
    many rows as ``dim``, such as the raw table it is derived from, whose
    Parquet row count comes from file metadata - and ``dim`` itself otherwise.
    A larger dimension falls back to a shuffled join, where adaptive
    execution splits skewed keys.
    """
    if dim.isStreaming:
        return dim
    rows = (bound if bound is not None else dim).count()
    return F.broadcast(dim) if rows <= max_rows else dim
