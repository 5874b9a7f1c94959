"""Pairs of short texts that differ in one character, without comparing all of them.

Two texts at an edit distance of one become equal once a character is taken out of
one or both. So each text is filed under itself and under every text that one
deletion makes of it, and only texts filed together are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletions(text: Column) -> Column:
    """The text itself and everything that taking out one character makes of it."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))),
        lambda k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.char_length(text))),
    )
    return F.array_distinct(F.concat(F.array(text), shorter))


def one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of rows whose ``text`` columns are at most one insertion, deletion or substitution apart, with ``edits``.

    The other columns of the two sides must not clash.
    """
    filed = [side.withColumnRenamed("text", f"_text{k}").withColumn("_under", F.explode(deletions(F.col(f"_text{k}")))) for k, side in enumerate((left, right))]
    met = filed[0].join(filed[1], "_under").withColumn("edits", F.levenshtein("_text0", "_text1")).where("edits <= 1")
    return met.drop("_under", "_text0", "_text1").distinct()
