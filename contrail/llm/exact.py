"""Exact duplicates: frequent digests are settled map-side, the rest by an ordinary shuffle.

A Misra-Gries summary of the digests (``DataFrame.freqItems``) names every
digest that makes up more than ``support`` of the rows, and at most
1/``support`` candidates in all. Their groups are counted exactly and
broadcast, so the copies of a very common text never meet in one task. The
digests that remain are each rarer than ``support`` and are grouped by a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.work import lower_ascii, stored


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.001) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``
    (rows), ``kept`` and ``text_sha256``. A null text counts as empty, so null
    and empty texts form one group. Every row of ``docs`` gives one row, and one
    row of each group is kept. Null ids lose against any other id. An empty
    table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(lower_ascii(text).cast("binary"), 256)
    rows = stored(
        docs.select(F.col(id_col).alias("doc_id"), digest.alias("digest"), F.monotonically_increasing_id().alias("row")),
        "digests",
    )
    frequent = rows.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    group = [F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")]
    winners = stored(rows.join(F.broadcast(frequent), "digest").groupBy("digest").agg(*group), "frequent-digests")
    common = rows.join(F.broadcast(winners), "digest")
    rest = rows.join(F.broadcast(winners), "digest", "left_anti")
    rare = rest.join(rest.groupBy("digest").agg(*group), "digest")
    return common.unionByName(rare).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, its columns unchanged."""
    kept = exact_groups(docs, id_col, text_col).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), F.sha2(lower_ascii(text).cast("binary"), 256).alias("digest"))
    same = F.col("doc")[id_col].eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("text_sha256"))
    return rows.join(kept, same).dropDuplicates(["kept_id", "text_sha256"]).select("doc.*")
