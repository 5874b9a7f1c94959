"""Removing long byte strings that occur more than once, by sorting sampled suffixes.

Sorting every suffix of a corpus would move two hundred bytes for each byte of
text. Instead, one suffix in about fifty is sampled, chosen by content: of
each ``length``-byte string, the sampled suffix begins at its leading part's smallest
16-byte hash. Equal strings therefore contain the same sampled suffix at the
same place. Suffixes that share their leading bytes with no other cannot lie in a repeat and
drop out. The others are range-partitioned with the text around them by splitters that Spark
samples, and sorted within their partition; there all strings that contain a
suffix are compared with those of its neighbours. A leading part that occurs more often
than a task should hold is spread over many tasks, string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import DOWN, FACTOR, prefix_hashes, slice_hashes, texts_in_runs
from contrail.llm.work import release, stored

GRAM = 16
#: Random number of each byte value; unlike for words, case counts.
RAW = np.random.default_rng(9).integers(1, 1 << 63, size=256, dtype=np.uint64)
#: Positions are counted within segments of at most this many bytes.
SEGMENT = 1 << 23
PLACE = np.uint64((1 << 24) - 1)
#: Strings are compared in lots of about this many bytes of context.
LOT = 2_000_000


def sampled(data: np.ndarray, borders: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Sampled suffixes of a run of texts: text number, hash of the leading bytes, first and last string that it stands for.

    Strings are given by their start in ``data``. Every ``length``-byte string inside a text belongs to exactly one suffix.
    """
    reach = length * 3 // 5 - GRAM + 1  # hashes looked at from a string's start
    lead = length - reach + 1  # bytes after the suffix's start that all its strings contain
    found: list[tuple[np.ndarray, ...]] = []
    for low in range(0, len(data), SEGMENT):
        part = data[low : low + SEGMENT + length]
        prefix = prefix_hashes(part, RAW)
        grams = (prefix[GRAM:] - prefix[:-GRAM]) * DOWN(len(prefix))[: len(prefix) - GRAM] * np.uint64(FACTOR)
        least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if reach > width:
            least = np.minimum(least[: width - reach], least[reach - width :])
        # Strings start at every byte that has ``length`` bytes of its text after it.
        inside = np.zeros(len(part) + 1, dtype=np.int8)
        first = np.clip(borders[:-1] - low, 0, len(part))
        last = np.clip(borders[1:] - length - low, 0, min(SEGMENT, len(part)))
        some = last > first
        inside[first[some]] += 1
        inside[last[some]] -= 1
        starts = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
        if not len(starts):
            continue
        owner = (least[starts] & PLACE).astype(np.int64)
        new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (starts[1:] != starts[:-1] + 1)])
        opens = np.flatnonzero(new)
        closes = np.concatenate([opens[1:], [len(starts)]]) - 1
        at = owner[opens]
        text = np.searchsorted(borders, starts[opens] + low, side="right") - 1
        found.append((text, slice_hashes(prefix, at, at + lead), starts[opens] + low, starts[closes] + low))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def _suffixes(docs: DataFrame, length: int) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = 0
            for data, borders in texts_in_runs(batch.column("text")):
                text, lead, first, last = sampled(data, borders, length)
                row = pa.array(before + text)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(row), batch.column("version").take(row), pa.array(lead.view(np.int64), pa.int64()),
                        pa.array(first - borders[text], pa.int32()), pa.array(last - borders[text], pa.int32()),
                    ],
                    names=["doc_id", "version", "lead", "first", "last"],
                )
                before += len(borders) - 1

    return docs.mapInArrow(task, "doc_id long, version int, lead long, first int, last int")


CONTEXT = "doc_id long, version int, lead long, first int, size int, sure boolean, bytes binary"


def _with_context(suffixes: DataFrame, length: int) -> DataFrame:
    """Each suffix of ``suffixes`` (lists by text) with the bytes of all strings that it stands for.

    Bytes that a task meets again are not sent again: both places are ``sure`` to be repeated, and only the first
    keeps its bytes, to be compared with other tasks' suffixes. The others go wherever there is room.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[bytes, int] = {}
            columns: list[list] = [[] for _ in range(6)]
            row, leads, firsts, sizes, sure, parts = columns
            for k, (text, own) in enumerate(zip(batch.column("text"), batch.column("suffixes"), strict=True)):
                data = text.as_py().encode()
                places = (own.values.field(c).to_pylist() for c in ("lead", "first", "last"))
                for lead, first, last in zip(*places, strict=True):
                    part = data[first : last + length]
                    before = seen.setdefault(part, len(row))
                    again = before < len(row)
                    if again:
                        sure[before] = True
                    row.append(k)
                    leads.append(hash((lead, k, first)) if again else lead)
                    firsts.append(first)
                    sizes.append(len(part))
                    sure.append(again)
                    parts.append(b"" if again else part)
            for start in range(0, len(row), 10_000):
                row_, leads_, firsts_, sizes_, sure_, parts_ = (c[start : start + 10_000] for c in columns)
                at = pa.array(row_, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(at), batch.column("version").take(at), pa.array(leads_, pa.int64()), pa.array(firsts_, pa.int32()),
                     pa.array(sizes_, pa.int32()), pa.array(sure_, pa.bool_()), pa.array(parts_, pa.binary())],
                    names=["doc_id", "version", "lead", "first", "size", "sure", "bytes"],
                )

    return suffixes.mapInArrow(task, CONTEXT)


def string_hashes(contexts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``length``-byte strings in each context, and the number of strings of each."""
    sizes = sizes_of(contexts)
    data = np.frombuffer(b"".join(contexts.to_pylist()), dtype=np.uint8)
    counts = np.maximum(sizes - length + 1, 0)
    shift = np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts)
    starts = np.arange(counts.sum()) + shift
    return slice_hashes(prefix_hashes(data, RAW), starts, starts + length), counts


def sizes_of(values: pa.Array) -> np.ndarray:
    return np.array([len(v) for v in values.to_pylist()], dtype=np.int64)


def _covered(rows: pa.Table, repeated: np.ndarray, counts: np.ndarray, length: int) -> pa.RecordBatch:
    """Byte ranges covered by repeated strings, one for each run of them in a context."""
    number = np.repeat(np.arange(len(counts)), counts)
    at = np.flatnonzero(repeated)
    if not len(at):
        at = np.zeros(0, dtype=np.int64)
    new = np.concatenate([[True], (at[1:] != at[:-1] + 1) | (number[at[1:]] != number[at[:-1]])])[: len(at)]
    opens = np.flatnonzero(new)
    closes = np.concatenate([opens[1:], [len(at)]])[: len(opens)] - 1
    row = number[at[opens]]
    start = rows["first"].to_numpy()[row] + at[opens] - (np.cumsum(counts) - counts)[row]
    picked = pa.array(row)
    return pa.RecordBatch.from_arrays(
        [
            rows["doc_id"].take(picked).combine_chunks(), rows["version"].take(picked).combine_chunks(),
            pa.array(start, pa.int64()), pa.array(start + at[closes] - at[opens] + length, pa.int64()),
        ],
        names=["doc_id", "version", "start", "end"],
    )


def _compare_neighbours(length: int):
    """Repeated strings among sorted suffixes; all suffixes with one leading part are in one lot."""

    def settle(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        hashes, counts = string_hashes(rows["bytes"], length)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        repeated = np.zeros(len(hashes), dtype=bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        return _covered(rows, repeated, counts, length)

    def known(rows: pa.RecordBatch) -> pa.RecordBatch:
        rows = rows.filter(rows.column("sure"))
        start = rows.column("first").to_numpy().astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("version"), pa.array(start), pa.array(start + rows.column("size").to_numpy())],
            names=["doc_id", "version", "start", "end"],
        )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            yield known(batch)
            batch = batch.filter(pc.greater(pc.binary_length(batch.column("bytes")), 0))
            if not batch.num_rows:
                continue
            leads = batch.column("lead").to_numpy(zero_copy_only=False)
            changes = np.flatnonzero(leads[1:] != leads[:-1]) + 1
            # Lots are cut only where the leading part changes.
            cut = int(changes[-1]) if len(changes) else 0
            if cut or held and held[-1].column("lead")[-1].as_py() != leads[0]:
                held += [batch.slice(0, cut)] if cut else []
                if sum(b.column("bytes").nbytes for b in held) >= LOT:
                    yield settle(held)
                    held = []
            held.append(batch.slice(cut))
        if held:
            yield settle(held)

    return task


def _spread_strings(length: int):
    """One row for each string of a context."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                hashes, counts = string_hashes(rows.column("bytes"), length)
                row = np.repeat(np.arange(len(counts)), counts)
                at = rows.column("first").to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(row)), rows.column("version").take(pa.array(row)),
                     pa.array(hashes.view(np.int64)), pa.array(at, pa.int64())],
                    names=["doc_id", "version", "string", "start"],
                )

    return task


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, most_in_task: int = 50_000
) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else in the corpus.

    Texts are UTF-8 bytes; strings never run from one text into another, may
    overlap, and are judged on the texts as given. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256``
    of the remaining bytes and ``removed``, the runs as ``start:end`` in bytes,
    comma-joined.

    A null text counts as empty; texts shorter than ``length`` lose nothing.
    Rows that repeat id and text are repeats of each other, so both lose what is long enough. Null ids are
    allowed. An empty table gives no rows; other columns are ignored. ``length`` is
    at least 100.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("version", F.hash("text"))
    sample = stored(_suffixes(texts, length), "suffixes")
    met = sample.groupBy("lead").agg(F.count("*").alias("n")).where("n > 1").withColumn("often", F.col("n") > most_in_task).drop("n")
    by_text = stored(
        sample.join(met, "lead").groupBy("doc_id", "version").agg(
            F.collect_list(F.struct("lead", "often", "first", "last")).alias("suffixes")
        ),
        "suffixes-by-text",
    )
    release(sample)

    def around(often: bool) -> DataFrame:
        own = by_text.withColumn("suffixes", F.filter("suffixes", lambda s: s["often"] == often)).where(F.size("suffixes") > 0)
        return _with_context(_same_text(texts, own, "inner").select("doc_id", "version", "text", "suffixes"), length)

    # This plan and the last join both read the texts dealt out by document, which Spark does once.
    spans = around(often=False).repartitionByRange("lead").sortWithinPartitions("lead").mapInArrow(
        _compare_neighbours(length), "doc_id long, version int, start long, end long"
    )
    if not by_text.where(F.exists("suffixes", lambda s: s["often"])).isEmpty():
        common = around(often=True)
        strings = common.where(F.length("bytes") > 0).mapInArrow(_spread_strings(length), "doc_id long, version int, string long, start long")
        repeated = strings.groupBy("string").count().where("count > 1").select("string")
        spans = spans.unionByName(
            strings.join(repeated, "string").select("doc_id", "version", "start", (F.col("start") + length).alias("end"))
        ).unionByName(
            common.where("sure").select("doc_id", "version", F.col("first").cast("long").alias("start"), (F.col("first") + F.col("size")).cast("long").alias("end"))
        )
    spans = spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, own in zip(batch.column("text"), batch.column("spans"), strict=True):
                data, runs = text.as_py().encode(), []
                if own.is_valid:
                    pairs = zip(own.values.field("start").to_pylist(), own.values.field("end").to_pylist(), strict=True)
                    for start, end in sorted(pairs):
                        if runs and start <= runs[-1][1]:
                            runs[-1][1] = max(runs[-1][1], end)
                        else:
                            runs.append([start, end])
                left, at = hashlib.sha256(), 0
                for start, end in runs:
                    left.update(data[at:start])
                    at = end
                left.update(data[at:])
                rows.append((len(data), sum(b - a for a, b in runs), len(runs), left.hexdigest(), ",".join(f"{a}:{b}" for a, b in runs)))
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"],
            )

    return _same_text(texts, spans, "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed string"
    )


def _same_text(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    own = found.withColumnsRenamed({"doc_id": "of", "version": "of_version"})
    return texts.join(own, texts["doc_id"].eqNullSafe(own["of"]) & (texts["version"] == own["of_version"]), how)
