"""Cutting lineage in iterative jobs.

Iterative jobs (graph search, repeated proximity rounds) would otherwise
build a plan that grows with every round. Each round's result is
checkpointed reliably into the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so a lost executor costs a re-read, not a replay
of every earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from contrail.sources.tables import shared_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the re-read DataFrame."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
