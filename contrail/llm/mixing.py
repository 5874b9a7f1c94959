"""Mixing sources to target weights by hash thresholds.

Every document gets a fixed hash. Per source, words are summed by hash bucket,
which shows the bucket where the source's budget runs out; only that bucket is
summed again, in finer buckets, until it holds one document. Documents below
the threshold are taken once more than the others. Nothing is sorted, and a
source that holds most rows is summed map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.work import stored

WORD = r"[^\x20\x09-\x0D]+"
BITS = 12
LEVELS = 5


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words wanted of each source.

    ``sources`` has ``source`` and ``source_size``. Sources in code-point
    order, null last, weigh ``weights`` in turn and split ``share`` of all words.
    No target exceeds ``most`` times its source; the excess goes to the others
    by weight. In order of size per weight the capped sources come first, so one
    running sum finds the level at which the others share.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    ranked = sources.withColumn("turn", (F.row_number().over(order) - 1) % len(weights)).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") + 1)
    )
    cap = F.col("source_size") * F.lit(float(most))
    by_ratio = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(), "source")
    before, after = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (
        ranked.withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("open", cap > F.col("level") * F.col("weight"))
    )
    shared = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    return levels.withColumn("shared", shared).select(
        "source",
        "source_size",
        F.when(F.col("shared").isNull(), cap).otherwise(F.least(cap, F.col("shared") * F.col("weight"))).alias("target"),
    )


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole passes over it and the hash below which its documents are taken once more."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    state = stored(
        targets.withColumn("passes", whole).select(
            F.col("source").alias("of"),
            "source_size",
            "target",
            "passes",
            (F.col("target") - F.col("passes") * F.col("source_size")).alias("wanted"),
            F.lit(0).cast("long").alias("threshold"),
            F.lit(2).cast("long").alias("inside"),
        ),
        "mix-level",
    )
    for level in range(LEVELS):
        width = 1 << (BITS * (LEVELS - 1 - level))
        low = F.col("threshold")
        inside = (F.col("place") >= low) & (F.col("place") < low + (width << BITS)) & (F.col("inside") > 1)
        counted = (
            sizes.join(state, sizes["source"].eqNullSafe(state["of"]) & inside)
            .groupBy("of", F.floor((F.col("place") - low) / width).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
        )
        running = Window.partitionBy("of").orderBy("bucket")
        reached = (
            counted.withColumn("until", F.sum("words").over(running))
            .select(F.col("of").alias("src"), "bucket", "words", "rows", "until")
        )
        # The boundary bucket is the first one whose running sum passes what is still wanted.
        edge = (
            state.join(reached, state["of"].eqNullSafe(reached["src"]) & (F.col("until") > F.col("wanted")))
            .groupBy(F.col("of").alias("src"))
            .agg(F.min(F.struct("bucket", "words", "rows", "until")).alias("edge"))
        )
        state = stored(
            state.join(edge, state["of"].eqNullSafe(edge["src"]), "left").select(
                "of", "source_size", "target", "passes",
                F.when(F.col("edge").isNull(), F.col("wanted"))
                .otherwise(F.col("wanted") - F.col("edge.until") + F.col("edge.words")).alias("wanted"),
                F.when(F.col("edge").isNull(), low).otherwise(low + F.col("edge.bucket") * width).alias("threshold"),
                F.when(F.col("edge").isNull(), F.col("inside")).otherwise(F.col("edge.rows")).alias("inside"),
                F.coalesce(F.col("edge.words"), F.lit(0)).alias("edge_words"),
                F.lit(width).alias("width"),
            ).withColumn(
                # One document is left at the boundary: take it if that comes nearer to the target.
                "threshold",
                F.when((F.col("inside") == 1) & (F.col("edge_words") > 0) & (F.col("edge_words") < 2 * F.col("wanted")),
                       F.col("threshold") + F.col("width")).otherwise(F.col("threshold")),
            ).drop("edge_words", "width"),
            "mix-level",
        )
        if state.where("inside > 1 AND wanted > 0").isEmpty():
            break
    return state.select("of", "source_size", "target", "passes", "threshold")


def _place(id_col: str):
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(11)), 64 - BITS * LEVELS)


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """How often each document enters a mix with the wanted share of each source.

    Returns ``(decisions, thresholds)``. Decisions have ``doc_id``, ``size``
    (words; null or empty text: 0), ``source_size``, ``target``, ``taken`` (words
    taken, repeats counted) and ``copies``. Thresholds have one row per source, for
    ``take_mix``. A null source is a source of its own. Rows with the same id share
    one hash and so one decision. An empty table gives no rows; other columns are
    ignored. The same documents give the same mix in every run.
    """
    sizes = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            _place(id_col).alias("place"),
        ),
        "sizes",
    )
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    limits = _thresholds(sizes, source_targets(totals, weights, share, most))
    decisions = sizes.join(limits, sizes["source"].eqNullSafe(limits["of"])).withColumn("copies", _copies(F.col("place")))
    return decisions.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    ), limits


def _copies(place):
    return F.col("passes") + (place < F.col("threshold")).cast("int")


def take_mix(docs: DataFrame, limits: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The mix itself: each document as many times as the thresholds say, with its own columns."""
    rows = docs.select(F.struct("*").alias("doc"), _place(id_col).alias("place"))
    return (
        rows.join(limits, F.col("doc")[source_col].eqNullSafe(F.col("of")))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), _copies(F.col("place")))))
        .select("doc.*")
    )
