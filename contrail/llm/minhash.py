"""Near-duplicate documents by b-bit MinHash.

A document's signature holds the smallest hash of its word shingles under many
hash functions. Bands of whole minima bring similar documents together; of
each minimum only the low bits are kept, packed into a few machine words, and
the share of equal lanes, corrected for chance collisions, estimates the
similarity of each pair that meets. What passes is confirmed on the full
shingle sets.

Groups of thousands of near copies are not compared pair by pair. A first
round links every member of a bucket to a leader; a second round looks only at
pairs that are still in different components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.work import fixed_width, groups, keep_documents, release, split_blocks, stored
from contrail.llm.words import shingle_sets
from contrail.operators.graph import connected_components

BANDS, ROWS = 20, 5
#: Hash functions in all; those beyond the bands only sharpen the estimate.
FUNCTIONS = 400
LANE_BITS = 4
LANES = np.uint64(0x1111111111111111)
#: A pair is confirmed on its full sets unless its estimate lies this many standard deviations below the threshold.
MARGIN = 4.5
#: Shingle sets that one block of a bucket holds.
SET_BYTES = 8 << 20

SIGNATURE = "doc_id long, n_shingles long, set_key binary, bands array<long>, band_keys binary, packed binary"


_RANDOM = np.random.default_rng(3)
FACTORS = _RANDOM.integers(1, 1 << 32, size=(FUNCTIONS, 1), dtype=np.uint32) | np.uint32(1)
OFFSETS = _RANDOM.integers(0, 1 << 32, size=(FUNCTIONS, 1), dtype=np.uint32)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.full(FUNCTIONS, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(low), 512):
        values = low[start : start + 512] ^ OFFSETS
        values *= FACTORS
        np.minimum(out, values.min(axis=1), out=out)
    return out


def pack(values: np.ndarray) -> np.ndarray:
    """The low bits of all minima, sixteen lanes to a machine word."""
    lanes = np.zeros(-(-len(values) // 16) * 16, dtype=np.uint64)
    lanes[: len(values)] = values & np.uint32((1 << LANE_BITS) - 1)
    places = (np.arange(16, dtype=np.uint64) * np.uint64(LANE_BITS))
    return np.bitwise_or.reduce(lanes.reshape(-1, 16) << places, axis=1)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity from packed signatures, corrected for lanes that agree by chance."""
    differ = a ^ b
    differ |= differ >> np.uint64(1)
    differ |= differ >> np.uint64(2)
    equal = 1 - np.bitwise_count(differ & LANES).sum(axis=-1) / FUNCTIONS
    chance = 1 / (1 << LANE_BITS)
    return (equal - chance) / (1 - chance)


def least_estimate(threshold: float) -> float:
    chance = 1 / (1 << LANE_BITS)
    equal = threshold + (1 - threshold) * chance
    return threshold - MARGIN * np.sqrt(equal * (1 - equal) / FUNCTIONS) / (1 - chance)


def _signatures(docs: DataFrame, n: int) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own in shingle_sets(batch.column(1), n):
                if not len(own):
                    rows.append((0, None, None, None, None))
                    continue
                least = minima(own)
                bands = [int.from_bytes(hashlib.blake2b(bytes([k]) + b.tobytes(), digest_size=8).digest(), "little", signed=True)
                         for k, b in enumerate(least[: BANDS * ROWS].reshape(BANDS, ROWS))]
                rows.append((len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(), bands, np.array(bands).tobytes(), pack(least).tobytes()))
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_shingles", "set_key", "bands", "band_keys", "packed"])

    return docs.mapInArrow(task, SIGNATURE)


def _leaders(least: float):
    """Pairs of a leader and each member of its bucket that looks similar, so fewer pairs than members."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for rows in groups(batches, ("band", "left_part", "right_part")):
            ids, packed = rows["class_id"].to_numpy(), fixed_width(rows["packed"], "<u8")
            order = np.argsort(ids, kind="stable")
            while len(order) > 1:
                leader, order = order[0], order[1:]
                near = estimate(packed[leader], packed[order]) >= least
                held.append((np.full(near.sum(), ids[leader]), ids[order[near]]))
                order = order[~near]
            if len(held) > 1000:
                yield _pairs(held)
                held = []
        if held:
            yield _pairs(held)

    return task


def _strangers(least: float, percent: int):
    """Links that join two components of a bucket, so fewer links than members.

    Pairs that look similar are compared on their full sets at once; those just below the threshold are never listed.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, ("band", "left_part", "right_part")):
            ids, labels, part = (rows[c].to_numpy() for c in ("class_id", "label", "part"))
            packed, bands, here = fixed_width(rows["packed"], "<u8"), fixed_width(rows["band_keys"], "<i8"), rows["band"][0].as_py()
            whole = [np.frombuffer(s, "<u8") for s in rows["shingles"].to_pylist()]
            sizes = np.array([len(s) for s in whole])
            places = np.split(np.unique(np.concatenate(whole), return_inverse=True)[1], np.cumsum(sizes)[:-1])
            mine, labels, links = np.zeros(sizes.sum(), dtype=bool), labels.copy(), []
            for k in range(len(ids) - 1):
                later = np.arange(k + 1, len(ids))
                later = later[labels[later] != labels[k]]
                if rows["left_part"][0] != rows["right_part"][0]:
                    later = later[part[later] != part[k]]
                near = later[estimate(packed[k], packed[later]) >= least]
                # A pair that shares several bands is compared in the first of them.
                near = near[bands[k][(bands[near] == bands[k]).argmax(axis=1)] == here]
                if not len(near):
                    continue
                mine[places[k]] = True
                starts = np.concatenate([[0], np.cumsum(sizes[near])[:-1]])
                both = np.add.reduceat(mine[np.concatenate([places[j] for j in near])], starts, dtype=np.int64)
                mine[places[k]] = False
                for j in near[100 * both >= percent * (sizes[k] + sizes[near] - both)]:
                    if labels[j] != labels[k]:
                        links.append((ids[k], ids[j]))
                        labels[labels == labels[j]] = labels[k]
            if links:
                yield _pairs([np.array(links).T])

    return task


def _pairs(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*held, strict=True)], names=["a", "b"])


def set_number(own: np.ndarray) -> int:
    """The first 60 bits of a shingle set's key, which number its class."""
    return int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=16).digest()[:8], "big") >> 4


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs of classes whose full shingle sets are similar enough.

    A class is read from the text of its first document. If that id has several texts, the others are passed over.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own = None, None
        for batch in batches:
            keep = []
            for a, b, left, right in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), batch.column("left_text"), shingle_sets(batch.column("right_text"), n), strict=True):
                if own is None or a != known:
                    own = next(shingle_sets(pa.array([left.as_py()], pa.string()), n))
                    known = a
                    if set_number(own) != a:
                        own = None
                if own is None or set_number(right) != b:
                    keep.append(False)
                    continue
                both = len(np.intersect1d(own, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(own) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = docs.where("doc_id IS NOT NULL")
    left = texts.select(F.col("doc_id").alias("left_id"), F.col("text").alias("left_text"))
    right = texts.select(F.col("doc_id").alias("right_id"), F.col("text").alias("right_text"))
    ids = classes.select("class_id", "first_id")
    named = pairs.join(ids.toDF("a", "left_id"), "a").join(ids.toDF("b", "right_id"), "b")
    return named.join(right, "right_id").join(left, "left_id").select("a", "b", "left_text", "right_text").mapInArrow(task, "a long, b long")


def _sets(classes: DataFrame, docs: DataFrame, n: int) -> DataFrame:
    """The shingle sets of classes, as sorted 64-bit hashes."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, own in enumerate(shingle_sets(batch.column("text"), n)):
                if len(own) and set_number(own) == batch["class_id"][k].as_py():
                    yield pa.RecordBatch.from_pydict({"class_id": [set_number(own)], "shingles": [own.tobytes()]})

    texts = docs.join(classes.withColumnRenamed("first_id", "doc_id"), "doc_id").select("class_id", "text")
    return texts.mapInArrow(task, "class_id long, shingles binary").dropDuplicates(["class_id"])


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    block: int = 2048,
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of ``percent`` or more.

    Words lie between white space, and A-Z count as a-z. Texts shorter than a
    shingle are one shingle. Returns ``doc_id``, ``n_shingles``, ``component_id``
    (smallest id reachable by links) and ``kept`` (that id's document). A pair at
    the threshold of 85 percent is missed about once in 100,000, and more similar ones ever more
    rarely; no pair below it is linked.

    Null texts and texts without words have no shingles and link with nothing.
    Equal sets are compared once, as a class. Rows with a null id link with
    nothing. Rows that repeat an id are reported as they come. An empty table gives no rows; other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stored(_signatures(texts, shingle_words), "signatures")
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    number = F.conv(F.substring(F.hex("set_key"), 1, 15), 16, 10).cast("long")
    classes = stored(usable.groupBy("set_key").agg(F.min("doc_id").alias("first_id")).withColumn("class_id", number), "classes")
    first = usable.join(classes, "set_key").where("doc_id = first_id").dropDuplicates(["class_id"])
    first = stored(first.select("class_id", "bands", "band_keys", "packed"), "class-signatures")
    # Most bands are met by one class only and are left here.
    bands = first.select("class_id", F.explode("bands").alias("band"))
    shared = bands.join(bands.groupBy("band").count().where("count > 1").select("band"), "band")
    shared = stored(shared.join(first.drop("bands"), "class_id"), "bands")
    release(first)
    least = float(least_estimate(percent / 100))

    met = stored(
        split_blocks(shared, "band", "class_id", block).mapInArrow(_leaders(least), "a long, b long").distinct(), "leaders"
    )
    links = stored(_confirmed(met, classes, texts, shingle_words, percent), "links")
    release(met)
    joined = connected_components(links.toDF("src", "dst"))

    labelled = shared.join(joined, F.col("class_id") == F.col("node"), "left").withColumn("label", F.coalesce("label", "class_id")).drop("node")
    open_bands = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("band")
    apart = labelled.join(open_bands, "band")
    sets = stored(_sets(classes.join(apart, "class_id", "left_semi").select("class_id", "first_id"), texts, shingle_words), "shingle-sets")
    apart = stored(apart.join(sets, "class_id"), "open-bands")
    release(shared, sets)
    # A block's sets are held in memory together, so long texts make smaller blocks.
    size = F.greatest(F.octet_length("shingles"), F.lit(SET_BYTES // block))
    more = stored(
        split_blocks(apart, "band", "class_id", SET_BYTES, size).mapInArrow(_strangers(least, percent), "a long, b long"), "links"
    )
    release(apart)
    joined = connected_components(links.unionByName(more).toDF("src", "dst"))
    release(links, more)

    labelled = classes.join(joined, F.col("class_id") == F.col("node"), "left").withColumn("label", F.coalesce("label", "class_id"))
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    settled = labelled.join(smallest, "label").select("set_key", "component_id")
    own = F.coalesce("component_id", "doc_id")
    return signed.join(settled, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"),
        F.col("doc_id").eqNullSafe(own).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, its columns unchanged."""
    found = near_duplicates(docs, id_col, text_col, **options)
    return keep_documents(docs, found.where("kept OR doc_id IS NULL").select("doc_id"), id_col)
