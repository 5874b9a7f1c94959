"""Drawing the documents that look most like a target text collection.

A 256-byte table lower-cases A-Z and blanks separators in the UTF-8 text, and
``bytes.split`` yields the words. Runs of words are hashed by chained CRC-32
checksums into a fixed number of buckets. A bucket weighs by how much more
frequent it is in the target than in the corpus. A document's mean weight plus
Gumbel noise is its score, and the highest scores form a random draw in
proportion to the weights.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.work import keep_documents, stored

#: Digits, letters and bytes of other characters stay; A-Z become a-z; everything else separates words.
TABLE = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Long texts are cut into words in pieces of about this many bytes, which bounds a task's memory.
PIECE = 1 << 20
#: Scores are counted in steps of this many to find where the draw ends.
STEP = 64
SCORES = "doc_id long, n_features long, weight long, score long"


def word_pieces(text: str | None, overlap: int) -> Iterator[tuple[list[bytes], int]]:
    """The words of a text in pieces, each after ``overlap`` words of the piece before, and how many those are."""
    data = (text or "").encode("utf-8", "replace").translate(TABLE)
    start, last = 0, []
    while start < len(data):
        end = data.find(b" ", start + PIECE)
        end = len(data) if end < 0 else end
        words = last + data[start:end].split()
        yield words, len(last)
        last, start = words[-overlap:] if overlap else [], end


def feature_buckets(text: str | None, run_words: int, buckets: int) -> Iterator[np.ndarray]:
    """Buckets of all runs of 1 to ``run_words`` successive words, repeats included."""
    for words, known in word_pieces(text, run_words - 1):
        hashes = list(map(crc32, words))
        yield np.array(hashes[known:], np.int64) % buckets
        for more in range(1, run_words):
            # The checksum of a longer run goes on from that of the run without its last word.
            hashes = list(map(crc32, words[more:], map(crc32, repeat(b" "), hashes)))
            yield np.array(hashes[max(known - more, 0) :], np.int64) % buckets


def bucket_counts(texts: DataFrame, text_col: str, run_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def task(batches):
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for found in feature_buckets(text.as_py(), run_words, buckets):
                    counts.update(found.tolist())
        yield pa.RecordBatch.from_pydict({"bucket": [*counts], "n": [*counts.values()]}, pa.schema({"bucket": pa.int64(), "n": pa.int64()}))

    out = np.zeros(buckets, np.int64)
    for bucket, n in texts.select(text_col).mapInArrow(task, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share of the target and of the corpus, each count plus one."""
    size, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = ((t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size)) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def noise(seed: int, doc_id: int | None) -> int:
    """Gumbel noise in thousandths that depends on the seed and the id alone."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resampling_scores(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
    run_words: int = 1,
    buckets: int = 10_000,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Score every document by its likeness to ``target`` and rank the drawn ones.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``. Of the
    documents with at least ``least_words`` words, ``percent`` of 100 are drawn, ties going to
    the smaller id; the others have a null rank. A null or empty text has no
    features and weight 0. Repeated rows are scored and drawn each by itself, and
    null ids share one noise and come last among ties. Either table may be empty. Other columns are ignored.
    """
    gain = gains(bucket_counts(docs, text_col, run_words, buckets), bucket_counts(target, target_col, run_words, buckets))

    def task(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = [(len(b), int(gain[b].sum())) for b in feature_buckets(text.as_py(), run_words, buckets)]
                n = sum(k for k, _ in found)
                weight = sum(g for _, g in found) // n if n else 0
                rows.append((doc_id, n, weight, weight + noise(seed, doc_id), sum(k for k, _ in found[::run_words])))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_features", "weight", "score", "words"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    scored = stored(source.mapInArrow(task, f"{SCORES}, words long"), "resampling-scores")
    return _ranked(scored, F.col("words") >= least_words, percent)


def _ranked(scored: DataFrame, eligible, percent: int) -> DataFrame:
    """Number the highest scores from 1 on. Only documents near or above the last drawn score are sorted."""
    step = F.floor(F.col("score") / STEP)
    counts = scored.where(eligible).groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    draw = sum(r["count"] for r in counts) * percent // 100
    lowest, seen = None, 0
    for r in counts:
        if seen < draw:
            lowest, seen = r.step, seen + r["count"]
    near = eligible & (step >= lowest) if draw else F.lit(False)
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), "weight", "n_features"]
    in_order = scored.where(near).repartitionByRange(*order).sortWithinPartitions(*order)
    # Within a partition the generated ids count up by one from a multiple of 2**33.
    numbered = stored(in_order.withColumn("place", F.monotonically_increasing_id()), "resampling-order")
    part = F.shiftright("place", 33)
    sizes = numbered.groupBy(part.alias("part")).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = stored(sizes.select("part", before.alias("before")), "resampling-offsets")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    sorted_rows = numbered.join(F.broadcast(offsets), part == F.col("part")).withColumn("rank", F.when(rank <= draw, rank))
    others = scored.where(~near).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return sorted_rows.select(columns).unionByName(others.select(columns))


def draw_documents(docs: DataFrame, scores: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The drawn documents themselves, with their own columns. Ids should be unique."""
    return keep_documents(docs, scores.where("rank IS NOT NULL").select("doc_id"), id_col)
