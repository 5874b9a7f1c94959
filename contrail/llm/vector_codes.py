"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted by Lloyd's rounds in integers, so every run gives the
same codes on any cluster. A round reads the state that the round before wrote:
each part's entry and its exact distance. A part whose entry did not move is
compared only with the entries that did; the others are compared with all. Each
task adds one row with the sums of its parts, and only these sums leave the
tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.work import release, stored

#: Components are held within this bound, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: ``whole`` holds the components as 32-bit integers, ``entries`` one byte and ``distances`` 64 bits for each part.
STATE = "vec_id long, label string, whole binary, entries binary, distances binary, error long, sums array<long>"


def integer_vectors(column: pa.Array, scale: int) -> list[bytes | None]:
    """Floored multiples of the components. None for vectors that are null, empty or not finite throughout."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    finite = np.isfinite(values)
    whole = np.clip(np.floor(np.where(finite, values, 0) * scale), -LARGEST, LARGEST).astype("<i4").tobytes()
    ends = np.cumsum([n or 0 for n in column.value_lengths().to_pylist()])
    bad = np.concatenate([[0], np.cumsum(~finite)])
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    keep = (ends > starts) & (bad[ends] == bad[starts])
    return [whole[4 * a : 4 * b] if k else None for a, b, k in zip(starts.tolist(), ends.tolist(), keep.tolist(), strict=True)]


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each point's nearest entry, the lower index on ties."""
    distances = np.stack([((points - entry) ** 2).sum(axis=1) for entry in entries], axis=1)
    index = distances.argmin(axis=1)
    return index, distances[np.arange(len(points)), index]


def reassign(
    points: np.ndarray, entries: np.ndarray, moved: np.ndarray, index: np.ndarray, distance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """``nearest`` for points whose nearest entry is known from before the ``moved`` entries changed."""
    index, distance = index.copy(), distance.copy()
    rescan = moved[index]
    held, active = np.flatnonzero(~rescan), np.flatnonzero(moved)
    index[rescan], distance[rescan] = nearest(points[rescan], entries)
    if len(active) and len(held):
        k, near = nearest(points[held], entries[active])
        k = active[k]
        better = (near < distance[held]) | ((near == distance[held]) & (k < index[held]))
        index[held[better]], distance[held[better]] = k[better], near[better]
    return index, distance


def _binary(matrix: np.ndarray, kind: str) -> pa.Array:
    """One binary value for each row of a matrix."""
    return pa.array([row.tobytes() for row in matrix.astype(kind)], pa.binary())


def _assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The next state: every part assigned to its nearest entry in ``books`` (part, entry, component)."""
    parts, size, width = books.shape

    def task(batches):
        counts, sums = np.zeros((parts, size), np.int64), np.zeros((parts, size, width), np.int64)
        schema = None
        for batch in batches:
            schema = batch.schema
            points = np.frombuffer(b"".join(batch["whole"].to_pylist()), "<i4").reshape(-1, parts, width).astype(np.int64)
            entries = np.frombuffer(b"".join(batch["entries"].to_pylist()), "u1").reshape(-1, parts).astype(np.int64)
            distances = np.frombuffer(b"".join(batch["distances"].to_pylist()), "<i8").reshape(-1, parts).copy()
            for p in range(parts):
                index, distances[:, p] = reassign(points[:, p], books[p], moved[p], entries[:, p], distances[:, p])
                entries[:, p] = index
                counts[p] += np.bincount(index, minlength=size)
                for k in np.unique(index):
                    sums[p, k] += points[index == k, p].sum(axis=0)
            new = {"entries": _binary(entries, "u1"), "distances": _binary(distances, "<i8"), "error": pa.array(distances.sum(axis=1))}
            yield pa.RecordBatch.from_arrays([new.get(f.name, batch[f.name]) for f in schema], schema=schema)
        if schema is not None:
            total = np.concatenate([counts.ravel(), sums.ravel()]).tolist()
            yield pa.RecordBatch.from_pylist([{"sums": total}], schema=schema)

    return state.where("sums IS NULL").mapInArrow(task, STATE)


def _moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Floored means of each entry's parts. An entry without parts stays."""
    totals = state.where("sums IS NOT NULL").select(F.posexplode("sums").alias("place", "value"))
    parts, size, _ = books.shape
    found = np.zeros(parts * size + books.size, np.int64)
    for place, value in totals.groupBy("place").agg(F.sum("value")).collect():
        found[place] = value
    counts, sums = np.split(found, [parts * size])
    counts = counts.reshape(parts, size, 1)
    return np.where(counts > 0, sums.reshape(books.shape) // np.maximum(counts, 1), books)


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array (part, entry, component).

    Codes have ``vec_id``, ``label`` (as text), ``code`` (two hex digits for each
    part) and ``error``, the squared distance between the vector and its entries in
    steps of 1/``scale``. ``decode`` turns a code back into a vector. The codebooks
    start as the parts of the vectors with the smallest ids; ``entries`` is 256 at most.

    Vectors that are null or empty, or hold null or non-finite components, have no
    row, nor have those whose length differs from that of the first vector. Repeated
    rows give a row each. Fewer vectors than ``entries`` give smaller codebooks, and
    none give an empty table. Where the length is not a multiple of ``parts``, zeros
    are added. Components beyond 2**27 steps are cut to that.
    """

    def task(batches):
        for batch in batches:
            whole = pa.array(integer_vectors(batch.column(2), scale), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), whole], names=["vec_id", "label", "whole"])

    source = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("v")
    )
    kept = stored(source.mapInArrow(task, "vec_id long, label string, whole binary").where("whole IS NOT NULL"), "integer-vectors")
    in_order = kept.orderBy("vec_id", "whole")
    length = sum(len(r.whole) for r in in_order.limit(1).collect())
    kept_length = F.octet_length("whole") == length
    missing = bytes(4 * (-(length // 4) % parts))
    first = b"".join(r.whole + missing for r in in_order.where(kept_length).limit(entries).collect())
    count = len(first) // max(length + len(missing), 1)
    books = np.frombuffer(first, "<i4").reshape(count, parts, -1 if count else 0).transpose(1, 0, 2).astype(np.int64)

    start = kept.where(kept_length).select(
        "vec_id",
        "label",
        F.concat("whole", F.lit(missing)).alias("whole"),
        F.lit(bytes(parts)).alias("entries"),
        F.lit(bytes(8 * parts)).alias("distances"),
        F.lit(0).cast("long").alias("error"),
        F.lit(None).cast("array<long>").alias("sums"),
    )
    state = stored(_assigned(start, books, np.ones(books.shape[:2], bool)), "vector-codes")
    release(kept)
    for _ in range(rounds):
        new = _moved_books(state, books)
        moved = (new != books).any(axis=2)
        if not moved.any():
            break
        books, before = new, state
        state = stored(_assigned(before, books, moved), "vector-codes")
        release(before)
    return state.where("sums IS NULL").select("vec_id", "label", F.lower(F.hex("entries")).alias("code"), "error"), books


def decode(code: str, books: np.ndarray, scale: int = 4096) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[k] for book, k in zip(books, bytes.fromhex(code), strict=True)]) / scale


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Adds ``label_error``, the error summed over all rows of the same label. Null labels form one group."""
    totals = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(totals, codes["label"].eqNullSafe(totals["of"])).drop("of")
