"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by random sign flips and fast Hadamard transforms; its
hash is the signed axis it then points to most. Two such hashes name a bucket.
Each table uses its own rotations, and every vector also enters the buckets of
its next-best axes, so that near vectors meet in fewer tables. All pairs that
meet are verified by their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.work import fixed_width, groups, split_blocks, stored
from contrail.operators.graph import connected_components

#: Hashes joined into one bucket key, and rotations (sign flips and transforms) for each hash.
HASHES = 2
ROTATIONS = 3


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of the last axis, whose length is a power of two."""
    size, half = x.shape[-1], 1
    while half < size:
        pairs = x.reshape(*x.shape[:-1], size // (2 * half), 2, half)
        a, b = pairs[..., 0, :], pairs[..., 1, :]
        x = np.stack([a + b, a - b], axis=-2).reshape(x.shape)
        half *= 2
    return x / np.sqrt(size)


def buckets(unit: np.ndarray, tables: int, probes: int, seed: int = 5) -> np.ndarray:
    """Bucket keys of unit vectors, shaped (vectors, tables, probes); the vector's own bucket comes first.

    The further buckets swap one axis for its runner-up, cheapest first.
    """
    size = 1 << max(int(unit.shape[1] - 1).bit_length(), 1)
    padded = np.zeros((len(unit), size), dtype=np.float64)
    padded[:, : unit.shape[1]] = unit
    rng = np.random.default_rng(seed)
    out = np.empty((len(unit), tables, probes), dtype=np.int64)
    for table in range(tables):
        axes, losses = [], []
        for _ in range(HASHES):
            x = padded
            for _ in range(ROTATIONS):
                x = hadamard(x * rng.choice([-1.0, 1.0], size=size))
            top = np.argsort(-np.abs(x), axis=1)[:, :3]
            value = np.take_along_axis(x, top, axis=1)
            axes.append(2 * top + (value < 0))
            losses.append((np.abs(value[:, :1]) - np.abs(value)) ** 2)
        ranks = axes[0].shape[1]
        choices = [(a, b) for a in range(ranks) for b in range(ranks)]
        loss = np.stack([losses[0][:, a] + losses[1][:, b] for a, b in choices], axis=1)
        keys = np.stack([axes[0][:, a] * (2 * size) + axes[1][:, b] for a, b in choices], axis=1)
        order = np.argsort(loss, axis=1, kind="stable")[:, :probes]
        out[:, table, : order.shape[1]] = np.take_along_axis(keys, order, axis=1)
        out[:, table, order.shape[1] :] = out[:, table, :1]
    return out


def _hashed(classes: DataFrame, tables: int, probes: int) -> DataFrame:
    """``class_id`` and ``weight`` with the unit vector and all bucket keys, the table's number in the key."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Vectors of different lengths are never compared, so each length is hashed by itself.
            lists = batch.column("embedding")
            sizes = np.array([len(v) for v in lists])
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                vectors = np.array(rows.column("embedding").to_pylist(), dtype=np.float64)
                vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                keys = buckets(vectors, tables, probes) * tables + np.arange(tables)[None, :, None]
                flat = (keys.reshape(len(vectors), -1) << 16) + size % (1 << 16)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("class_id"), rows.column("weight"), pa.array([v.tobytes() for v in vectors], pa.binary()),
                        pa.array(list(flat), pa.list_(pa.int64())), pa.array([k.tobytes() for k in flat], pa.binary()),
                    ],
                    names=["class_id", "weight", "vector", "buckets", "keys"],
                )

    return classes.mapInArrow(task, "class_id long, weight long, vector binary, buckets array<long>, keys binary")


def _compare(threshold: float):
    """Links among the vectors of each block pair: per vector the new links and the smallest vector it is joined to."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for rows in groups(batches, ("bucket", "left_part", "right_part")):
            ids, part = rows["class_id"].to_numpy(), rows["part"].to_numpy()
            vectors = fixed_width(rows["vector"], "<f8")
            linked = vectors @ vectors.T >= threshold
            if rows["left_part"][0] != rows["right_part"][0]:
                linked &= part[:, None] != part[None, :]
            np.fill_diagonal(linked, False)
            a, b = np.nonzero(linked)
            if not len(a):
                continue
            # A pair may meet in several buckets; it counts in the first one that both are in.
            keys, here = fixed_width(rows["keys"], "<i8"), rows["bucket"][0].as_py()
            first = np.empty(len(a), dtype=bool)
            for start in range(0, len(a), 100_000):
                x, y = keys[a[start : start + 100_000]], keys[b[start : start + 100_000]]
                least = np.full(len(x), np.iinfo(np.int64).max)
                for k in range(x.shape[1]):
                    both = (x[:, k, None] == y).any(axis=1)
                    least[both] = np.minimum(least[both], x[both, k])
                first[start : start + 100_000] = least == here
            weights = rows["weight"].to_numpy()
            links = np.bincount(a[first], weights=weights[b[first]], minlength=len(ids)).astype(np.int64)
            joined = np.arange(len(ids))
            while True:
                nearer = joined.copy()
                np.minimum.at(nearer, a, joined[b])
                nearer = nearer[nearer]
                if (nearer == joined).all():
                    break
                joined = nearer
            found = (links > 0) | (joined != np.arange(len(ids)))
            held.append((ids[found], links[found], ids[joined][found]))
            if len(held) >= 1000:
                yield _links(held)
                held = []
        if held:
            yield _links(held)

    return task


def _links(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*held, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=["class_id", "links", "joined"])


def link_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    tables: int = 4,
    probes: int = 4,
    block: int = 1024,
) -> DataFrame:
    """Group vectors whose cosine is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable by links) and ``kept`` (the component's smallest id).
    Equal vectors are compared once, as a class with a weight. A pair at cosine 0.95
    in 64 dimensions is missed about once in 10,000 with four tables of four
    probes; no pair below the threshold is linked. A bucket of more than
    ``block`` vectors is compared in blocks by several tasks.

    Null, empty and zero vectors, and those with null or non-finite components,
    link with nothing. Rows that repeat an id are vectors of their own that share the
    id. An empty table gives no rows; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    usable = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    classes = stored(
        rows.where("embedding IS NOT NULL").groupBy("embedding").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("weight")),
        "vector-classes",
    )
    hashed = stored(_hashed(classes.repartition("class_id"), tables, probes), "vector-buckets")
    members = hashed.select("class_id", "weight", "vector", "keys", F.explode(F.array_distinct("buckets")).alias("bucket"))
    found = stored(
        split_blocks(members, "bucket", "class_id", block).mapInArrow(
            _compare(threshold), "class_id long, links long, joined long"
        ),
        "vector-links",
    )
    counts = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("class_id").alias("src"), F.col("joined").alias("dst")))
    settled = (
        classes.join(counts, "class_id", "left")
        .join(components, F.col("class_id") == F.col("node"), "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("label", "class_id").alias("component_id"),
        )
    )
    return rows.join(settled, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )
