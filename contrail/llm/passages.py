"""Near-duplicate passages by compact windows.

Every change between two copies costs both some of their word shingles, so
similar passages cannot be changed everywhere: ``least_run`` gives the length
of a run of words that they must have in common unchanged. Of the hashes of
shorter runs, the Cartesian tree names those that are the smallest of some
compact window; a common run of that length always holds such an anchor, the
same in both copies. No hash function can miss a passage by chance.

Texts that are equal as a whole are compared once and linked with the one that
stands for them. Documents that share passages form classes. All places of an
anchor are compared with its first place. Those still in different classes then
meet in blocks, where each comparison that succeeds joins two classes. So no two
documents with a similar passage end up in different classes, while only links
that join classes leave a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.exact import exact_groups
from contrail.llm.words import FACTOR, mix, prefix_hashes, slice_hashes, texts_in_runs, word_spans
from contrail.llm.work import release, stored
from contrail.operators.graph import connected_components

#: Words by which an insertion or deletion may shift two copies against each other.
SHIFT = 12
#: Stretches of a document are cut in groups of partners, so that no task holds all those of a much copied one.
PARTNER_GROUPS = 64
#: Words around the places of a group that one task holds at a time.
BLOCK_WORDS = 1 << 18

PLACE = ("doc_id", "c", "r", "back", "ahead")
WORD = r"[^\x20\x09-\x0D]+"
FOUND = "doc_id long, start_word long, n_words long, match_doc_id long, match_start long, match_words long, similarity double"


def least_run(width: int, n: int, similarity: float) -> int:
    """Shingles in the longest unchanged run of any two similar passages of at least ``width`` shingles of ``n`` words.

    With k changes inside, the common shingles fall into k + 1 runs. Each change costs the two
    passages at least 2 * (n - 1) shingles, which the similarity allows only to long passages.
    This holds for passages that do not repeat their own shingles.
    """
    common = 2 * similarity / (1 + similarity) * width
    if similarity >= 1:
        return width
    for_change = max(2 * (n - 1), 1) * similarity / (1 - similarity)
    changes = range(int(common / for_change) + 2)
    return max(math.ceil(min(max(common, for_change * k) / (k + 1) for k in changes) - 1e-9), 1)


def shingle_sequence(words: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(max(len(words) - n + 1, 0), dtype=np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(FACTOR) + words[k : k + len(out)])
    return out


def shingles_of(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The shingle sequence of each text."""
    for data, borders in texts_in_runs(texts):
        starts, ends = word_spans(data)
        items = shingle_sequence(slice_hashes(prefix_hashes(data), starts, ends), n)
        firsts = np.searchsorted(starts, borders).tolist()
        for a, b in zip(firsts[:-1], firsts[1:], strict=True):
            yield items[a : max(b - n + 1, a)]


def compact_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Centres of the compact windows: the places whose value is the smallest of some stretch of ``width`` places.

    Zeros are borders that no window spans; of equal values the first is the smallest.
    """
    if len(values) < width:
        return np.zeros(0, dtype=np.int64)
    least = [values]
    while 2 << (len(least) - 1) <= width:
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    level = width.bit_length() - 1
    rest = width - (1 << level)
    lowest = np.minimum(least[level][: len(values) - width + 1], least[level][rest : rest + len(values) - width + 1])
    centre = _first_at_least(least, lowest)
    return centre[values[centre] > 0]


def _first_at_least(least: list[np.ndarray], lowest: np.ndarray) -> np.ndarray:
    """Place of each stretch's smallest value: the first place from the stretch's start that is not above it."""
    at = np.arange(len(lowest))
    for k in range(len(least) - 1, -1, -1):
        inside = at < len(least[k])
        inside[inside] = least[k][at[inside]] > lowest[inside]
        at[inside] += 1 << k
    return np.unique(at)


def _next_words(words: np.ndarray, places: np.ndarray, step: int) -> np.ndarray:
    """One byte for each of the eight words from ``places`` on in direction ``step``, the nearest lowest."""
    out = np.zeros(len(places), dtype=np.uint64)
    for k in range(8):
        at = np.clip(places + step * k, 0, len(words) - 1)
        out |= (words[at] & np.uint64(0xFF)) << np.uint64(8 * k)
    return (out & np.uint64((1 << 63) - 1)).view(np.int64)


def _equal_words(side: str) -> str:
    """SQL: how many of the eight words on one side of two places may be equal, from the nearest on."""
    differ = f"(own.{side} ^ lead.{side})"
    return f"if({differ} = 0, 8, cast(floor(log2(cast({differ} & -{differ} AS double)) / 8) AS int))"


def _run_goes_on(more: int) -> str:
    """SQL condition: around a common anchor, or one of its repeats, ``more`` further words may be equal."""
    back, ahead = _equal_words("back"), _equal_words("ahead")
    return f"own.c < own.r OR lead.c < lead.r OR {back} = 8 OR {ahead} = 8 OR {back} + {ahead} >= {more}"


def _one_word_runs(
    words: np.ndarray, values: np.ndarray, firsts: np.ndarray, centre: np.ndarray, n: int, passage: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Value, first and last place of each anchor, where those of one word over and over are told apart by their borders.

    Such a run has a single shingle. It is a passage of its own if it is ``passage`` words long, and else
    can only be part of one together with the word before or after it.
    """
    new = np.ones(len(words) + 1, dtype=bool)
    new[1:-1] = words[1:] != words[:-1]
    new[firsts] = True
    borders = np.flatnonzero(new)
    run = np.searchsorted(borders, centre, side="right")
    same = borders[run] - centre >= n
    run = np.unique(run[same])
    start, end = borders[run - 1], borders[run]
    value, plain = values[start], centre[~same]
    inner = ~np.isin(np.stack([start, end]), firsts)
    with_word = [mix(value * np.uint64(FACTOR) + words[np.clip(at, 0, len(words) - 1)]) for at in (start - 1, end)]
    kinds = [(value, end - start >= passage), (with_word[0], inner[0]), (mix(with_word[1]), inner[1])]
    return (
        np.concatenate([values[plain], *(v[where] for v, where in kinds)]),
        np.concatenate([plain, *(start[where] for _, where in kinds)]),
        np.concatenate([plain, *(end[where] - n for _, where in kinds)]),
    )


def _anchors(docs: DataFrame, n: int, width: int, reach: int, passage: int) -> DataFrame:
    """Runs of ``n`` words whose hash is the smallest of ``width`` successive ones, by their first word.

    Where a text repeats a run within ``reach`` words, one row covers all its places, from ``c`` to ``r``.
    ``back`` and ``ahead`` tell the words around the first. One word over and over is named by
    ``_one_word_runs``.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = 0
            for data, borders in texts_in_runs(batch.column("text")):
                starts, ends = word_spans(data)
                words = slice_hashes(prefix_hashes(data), starts, ends)
                values = shingle_sequence(words, n) | np.uint64(1)
                firsts = np.searchsorted(starts, borders)
                across = (firsts[1:, None] - np.arange(1, n)).ravel()
                values[across[(across >= 0) & (across < len(values))]] = 0
                centre = compact_windows(values, width)
                value, centre, last = _one_word_runs(words, values, firsts, centre, n, passage)
                text = np.searchsorted(firsts, centre, side="right") - 1
                order = np.lexsort((centre, value, text))
                value, centre, last, text = value[order], centre[order], last[order], text[order]
                again = (value[1:] == value[:-1]) & (text[1:] == text[:-1]) & (centre[1:] - last[:-1] <= reach)
                first = np.concatenate([[True], ~again])[: len(centre)]
                last = last[np.concatenate([~again, [True]])[: len(centre)]]
                value, centre, text = value[first], centre[first], text[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(value.view(np.int64)),
                        batch.column("doc_id").take(pa.array(before + text)),
                        pa.array((centre - firsts[text]).astype(np.int32)),
                        pa.array((last - firsts[text]).astype(np.int32)),
                        pa.array(_next_words(words, centre - 1, -1)),
                        pa.array(_next_words(words, centre + n, 1)),
                    ],
                    names=["value", "doc_id", "c", "r", "back", "ahead"],
                )
                before += len(borders) - 1

    return docs.mapInArrow(task, "value long, doc_id long, c int, r int, back long, ahead long")


CANDIDATE = "doc_id long, match_doc_id long, number long, c int, r int, mc int, ml int, mr int"


def _columns(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.stack([batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in names])


def _batch(columns: list, schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [part.split() for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields]
    )


def _chains(reach: int):
    """Stretches of a pair of documents in which common anchors follow each other within ``reach`` words.

    Rows come sorted by pair and by the anchors' places in the first document. In the other one the
    anchors may stand in any order.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((6, 0), dtype=np.int64)
        number = 0

        def stretches(rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
            nonlocal number
            at = rows[:, starts]
            numbers = number + np.arange(len(starts))
            number += len(starts)
            last, match_last = np.maximum.reduceat(rows[3], starts), np.maximum.reduceat(rows[5], starts)
            return _batch([at[0], at[1], numbers, at[2], last, at[4], np.minimum.reduceat(rows[4], starts), match_last], CANDIDATE)

        for batch in batches:
            rows = np.concatenate([held, _columns(batch, ["doc_id", "match_doc_id", "c", "r", "mc", "mr"])], axis=1)
            if not rows.shape[1]:
                continue
            other = (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])
            apart = np.concatenate([[0], np.cumsum(other)]) << 32
            joined = (rows[2] + apart)[1:] <= np.maximum.accumulate(rows[3] + apart)[:-1] + reach
            starts = np.concatenate([[0], np.flatnonzero(~joined) + 1])
            if len(starts) > 1:
                yield stretches(rows[:, : starts[-1]], starts[:-1])
            held = rows[:, starts[-1] :]
        if held.shape[1]:
            yield stretches(held, np.array([0]))

    return task


def exact_run(here: np.ndarray, there: np.ndarray, at: int, match_at: int) -> tuple[int, int]:
    """First and last place here of the equal shingles around a pair of places."""
    back = min(at, match_at)
    ahead = max(min(len(here) - at, len(there) - match_at), -back)
    differ = np.flatnonzero(here[at - back : at + ahead] != there[match_at - back : match_at + ahead])
    k = int(np.searchsorted(differ, back))
    start = int(differ[k - 1]) + 1 if k else 0
    end = int(differ[k]) if k < len(differ) else back + ahead
    return at - back + start, at - back + end - 1


def densest(shared: np.ndarray, least: float) -> tuple[int, int]:
    """The stretch (start, end) in which shared places outweigh the others the most."""
    total = np.concatenate([[0.0], np.cumsum(np.where(shared, 1 - least, -least))])
    end = int(np.argmax(total - np.minimum.accumulate(total)))
    return int(np.argmin(total[: end + 1])), end


def longest(shared: np.ndarray, least: float, width: int) -> tuple[int, int]:
    """The longest stretch (start, end) of which at least the share ``least`` is shared.

    Unshared ends are left out unless the stretch needs them to be ``width`` long.
    """
    total = np.concatenate([[0.0], np.cumsum(np.where(shared, 1 - least, -least))]) + 1e-9 * np.arange(len(shared) + 1)
    starts = np.searchsorted(-np.minimum.accumulate(total), -total)
    high = int(np.argmax(np.arange(len(total)) - starts))
    low = int(starts[high])
    inside = np.flatnonzero(shared[low:high])
    if high - low < width or not len(inside):
        return 0, 0
    start, end = low + int(inside[0]), low + int(inside[-1]) + 1
    end = max(end, min(high, start + width))
    return min(start, max(low, end - width)), end


def members(codes: np.ndarray, kinds: int) -> np.ndarray:
    """For each of ``kinds`` codes, whether it occurs."""
    table = np.zeros(kinds, dtype=bool)
    table[codes] = True
    return table


def jaccard(own: np.ndarray, other: np.ndarray) -> float:
    return np.count_nonzero(own & other) / max(np.count_nonzero(own | other), 1)


def similar_windows(here: np.ndarray, there: np.ndarray, kinds: int, width: int, least: float) -> tuple[int, int, float] | None:
    """The first two stretches of ``width`` shingles that are similar, by their starts, and their similarity."""
    needed = 2 * least / (1 + least) * width - 1e-9

    def shares(shared: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(shared)])
        return total[width:] - total[:-width]

    if min(len(here), len(there)) < width or shares(members(here, kinds)[there]).max() < needed:
        return None
    # With the next shingle, no stretch there gains more shared places than this.
    gain = int(np.bincount(there).max())
    start, before = 0, None
    for rich in np.flatnonzero(shares(members(there, kinds)[here]) >= needed).tolist():
        if rich < start:
            continue
        own = members(here[rich : rich + width], kinds)
        if before is not None and np.array_equal(own, before):
            continue
        before = own
        found = shares(own[there])
        for match in np.flatnonzero(found >= needed).tolist():
            similarity = jaccard(own, members(there[match : match + width], kinds))
            if similarity >= least:
                return rich, match, similarity
        start = rich + max(math.ceil((needed - int(found.max())) / gain), 1)
    return None


def similar_parts(here: np.ndarray, there: np.ndarray, width: int, least: float) -> Iterator[tuple[int, int, int, int, float]]:
    """Verified passages of two shingle sequences: first and last place in each, and their Jaccard similarity."""
    if len(here) >= width and np.array_equal(here, there):
        yield 0, len(here) - 1, 0, len(here) - 1, 1.0
        return
    distinct, codes = np.unique(np.concatenate([here, there]), return_inverse=True)
    here, there, kinds = codes[: len(here)], codes[len(here) :], len(distinct)
    shared = members(there, kinds)[here]
    if longest(members(here, kinds)[there], least, width) == (0, 0):
        return
    todo = [(0, len(here))]
    # Passages that are shared to this degree on both sides are always similar enough.
    surely = 2 * least / (1 + least)
    choices = [partial(densest, least=least), *(partial(longest, least=k, width=width) for k in (surely, (surely + least) / 2, least))]
    while todo:
        low, high = todo.pop()
        # A passage needs this share of shared shingles.
        if high - low < width or longest(shared[low:high], least, width) == (0, 0):
            continue
        for choose in choices:
            start, end = choose(shared[low:high])
            if end - start < width:
                continue
            own = members(here[low + start : low + end], kinds)
            first, last = choose(own[there])
            if last - first < width:
                continue
            similarity = jaccard(own, members(there[first:last], kinds))
            if similarity >= least:
                yield low + start, low + end - 1, first, last - 1, similarity
                todo += [(low, low + start), (low + end, high)]
                break
        else:
            if found := similar_windows(here[low:high], there, kinds, width, least):
                start, match, similarity = found
                yield low + start, low + start + width - 1, match, match + width - 1, similarity
                todo += [(low, low + start), (low + start + width, high)]


def near_duplicate_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    passage_words: int = 50,
    similarity: float = 0.8,
) -> DataFrame:
    """Passages of at least ``passage_words`` words that two documents share, exactly or nearly.

    Returns ``doc_id``, ``start_word`` and ``n_words`` of the passage, where it stands in
    ``match_doc_id`` (``match_start``, ``match_words``), and the Jaccard ``similarity`` of
    the two passages' word shingles. The larger id comes first. ``component_id`` is the smallest
    document that can be reached by shared passages, so any two documents that share one have the same.
    Every document that shares a passage is in a row, as one side or the other. Two documents of one class
    that are linked through others need not have a row of their own. Of texts that are equal but for the
    case of A-Z, the one with the largest id is compared with different texts, and has one more row for each
    of the others, over the whole text. None below ``similarity`` is returned.

    Words lie between white space, and A-Z count as a-z. Null, empty and short
    texts share nothing, and repeats within one document are not reported. Rows with a null
    id are left out; rows that repeat an id count as one document. An
    empty table gives no rows; other columns are ignored.
    """
    width = passage_words - shingle_words + 1
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where(
        "doc_id IS NOT NULL AND text IS NOT NULL"
    )
    run = least_run(width, shingle_words, similarity) + shingle_words - 1
    anchor = max(2 * run // 3, 1)
    more = run - anchor
    copies = stored(_whole_copies(texts), "copies")
    different = texts.join(copies, texts["doc_id"] == copies["match_doc_id"], "left_anti")
    shared = stored(_in_several(_anchors(different, anchor, more + 1, 2 * width, passage_words)), "shared-anchors")
    with_first = shared.select(F.struct(*PLACE).alias("own"), "lead").where("own.doc_id > lead.doc_id").where(_run_goes_on(more))
    found = _verified(texts, _met(with_first), shingle_words, width, similarity, anchor)
    component = F.coalesce("component_id", "doc_id").alias("component_id")
    places = stored(shared.join(_classes(found), "doc_id", "left").select("value", *PLACE, component, "lead"), "places")
    release(shared)
    meetings = _meetings(places, more, 2 * (width + SHIFT) + anchor)
    links = stored(_between_classes(texts, meetings, shingle_words, width, similarity, anchor), "class-links")
    rest = _common_places(links, places).where(_run_goes_on(more))
    found = found.unionByName(_verified(texts, _met(rest), shingle_words, width, similarity, anchor)).distinct()
    release(places, links)
    words = texts.select("doc_id", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words")).where(F.col("n_words") >= passage_words)
    start = F.lit(0).cast("long")
    whole = copies.join(words, "doc_id").select(
        "doc_id", start.alias("start_word"), "n_words", "match_doc_id", start.alias("match_start"),
        F.col("n_words").alias("match_words"), F.lit(1.0).alias("similarity"),
    )
    rows = stored(found.unionByName(whole.distinct()), "linked-passages")
    return rows.join(_classes(rows), "doc_id")


def _classes(found: DataFrame) -> DataFrame:
    """Each document with a passage, and as ``component_id`` the smallest document that links lead to."""
    edges = found.select(F.col("doc_id").alias("src"), F.col("match_doc_id").alias("dst"))
    return connected_components(edges).select(F.col("node").alias("doc_id"), F.col("label").alias("component_id"))


def _met(pairs: DataFrame) -> DataFrame:
    """Places ``own`` and ``lead`` of one anchor in two documents, as columns."""
    return pairs.select(
        "own.doc_id", F.col("lead.doc_id").alias("match_doc_id"), "own.c", "own.r", F.col("lead.c").alias("mc"), F.col("lead.r").alias("mr")
    )


def _meetings(places: DataFrame, more: int, around: int) -> DataFrame:
    """The places of each anchor whose documents are in several classes, by the groups in which they meet.

    In a group, each place that ``asks`` is compared with each that ``stands``. Places meet by the words
    around the anchor, so a short frequent line alone brings none together. ``parts`` is the number of blocks
    that hold the group, with ``around`` words for each place.
    """
    several = places.groupBy("value").agg(
        F.mode("component_id").alias("main"), F.min("component_id").alias("low"), F.max("component_id").alias("high")
    )
    compared = F.expr("doc_id = lead.doc_id AND c = lead.c")
    # Of two places in different classes, one at least is outside the anchor's most frequent class.
    still = places.where(~compared).join(several.where("low < high"), "value").withColumn("apart", F.expr("component_id != main"))
    # One side of the anchor has half of the ``more`` equal words. Around the later places of a repeated run, the words
    # are not known, so these meet all others.
    half = min((more + 1) // 2, 8)
    once = [
        (f"value, 0, {_nearest('back', half)}", "true", "apart"),
        (f"value, 1, {_nearest('ahead', half)}", "true", "apart"),
        ("value, 2", "false", "apart"),
        ("value, 3", "NOT apart", "false"),
    ]
    again = [("value, 2", "true", "apart"), ("value, 3", "false", "apart")]
    ways = [
        "array(" + ", ".join(f"named_struct('key', xxhash64({key}), 'stands', {stands}, 'asks', {asks})" for key, stands, asks in kind) + ")"
        for kind in (again, once)
    ]
    met = still.select("doc_id", "c", "r", "component_id", F.explode(F.expr(f"if(c < r, {ways[0]}, {ways[1]})")).alias("way"))
    met = stored(met.select("doc_id", "c", "r", "component_id", "way.*").where("stands OR asks"), "meetings")
    size = F.when(F.col("stands"), F.col("r") - F.col("c") + around).otherwise(0)
    groups = met.groupBy("key").agg(
        F.ceil(F.sum(size) / BLOCK_WORDS).cast("int").alias("parts"), F.max("asks").alias("asked"),
        F.min("component_id").alias("low"), F.max("component_id").alias("high"),
    )
    return met.join(groups.where("parts > 0 AND asked AND low < high").select("key", "parts"), "key")


def _between_classes(texts: DataFrame, meetings: DataFrame, n: int, width: int, similarity: float, anchor: int) -> DataFrame:
    """Pairs of documents with a similar passage that join the classes of each group of places.

    A group's standing places are dealt to blocks, and each asking place goes to all of them.
    So every two places meet, while a task holds one block and gives fewer pairs than places.
    """
    around = width + SHIFT
    wanted = meetings.groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_list(F.struct("c", "r", "key", "parts", "stands", "asks", "component_id")).alias("places")
    )
    schema = "doc_id long, c int, l int, key long, parts int, stands boolean, asks boolean, component_id long, words string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, own in zip(*batch.columns, strict=True):
                data = np.frombuffer((text.as_py() + "\n").encode(), dtype=np.uint8)
                starts, ends = word_spans(data)
                raw = data.tobytes()
                rows = []
                for p in own.as_py():
                    left, last = max(p["c"] - around, 0), min(p["r"] + anchor + around, len(ends)) - 1
                    if left <= last:
                        words = raw[starts[left] : ends[last]].decode()
                        rows.append((doc_id.as_py(), p["c"], left, p["key"], p["parts"], p["stands"], p["asks"], p["component_id"], words))
                if rows:
                    yield _batch(list(zip(*rows, strict=True)), schema)

    one = texts.dropDuplicates(["doc_id"]).join(wanted, F.col("doc_id") == F.col("of")).select("doc_id", "text", "places")
    roles = """concat(
        if(stands, array(named_struct('part', cast(pmod(xxhash64(doc_id), parts) AS int), 'asking', false)), array()),
        if(asks, transform(sequence(0, parts - 1), p -> named_struct('part', p, 'asking', true)), array()))"""
    dealt = one.mapInArrow(cut, schema).select("key", F.explode(F.expr(roles)).alias("role"), "doc_id", "component_id", "c", "l", "words")
    dealt = dealt.select("key", "role.part", "role.asking", "doc_id", "component_id", "c", "l", "words")
    order = ["key", "part", "asking", "doc_id", "c"]
    links = dealt.repartition("key", "part").sortWithinPartitions(*order).mapInArrow(_joining(n, width, similarity), "a long, b long")
    return links.select(F.greatest("a", "b").alias("doc_id"), F.least("a", "b").alias("match_doc_id")).distinct()


def _joining(n: int, width: int, least: float):
    """Links that join the classes of a block, so fewer links than places."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, here = None, None
        for batch in batches:
            links = []
            numbers = zip(*(batch.column(k).to_pylist() for k in ("key", "part", "asking", "doc_id", "component_id", "c", "l")), strict=True)
            for (key, part, asking, doc_id, label, c, left), own in zip(numbers, shingles_of(batch.column("words"), n), strict=True):
                if here != (key, part):
                    here, block = (key, part), Block(width, least)
                if asking:
                    links += [(doc_id, other) for other in block.join(label, own, c - left)]
                else:
                    block.add(doc_id, label, own, c - left)
            if links:
                yield _batch(list(zip(*links, strict=True)), "a long, b long")

    return task


class Block:
    """Places of one group, with the shingles around them and the classes of their documents."""

    def __init__(self, width: int, least: float):
        self.width, self.least, self.surely = width, least, 2 * least / (1 + least)
        self.rows: list[tuple[int, int, np.ndarray, int]] = []
        self.codes = None

    def add(self, doc_id: int, label: int, own: np.ndarray, at: int) -> None:
        self.rows.append((doc_id, label, own, at))

    def _index(self) -> None:
        """Number the distinct shingles. A border, which no shingle equals, follows each place's own."""
        border = np.zeros(1, dtype=np.uint64)
        flat = np.concatenate([part for row in self.rows for part in (row[2], border)])
        self.known, self.codes = np.unique(flat, return_inverse=True)
        sizes = np.array([len(row[2]) + 1 for row in self.rows])
        self.starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        self.borders = self.starts + sizes - 1
        self.row = np.repeat(np.arange(len(sizes)), sizes)
        self.longest = float(sizes.max())
        self.labels = np.array([row[1] for row in self.rows])
        self.joined: dict[int, int] = {}

    def join(self, label: int, own: np.ndarray, at: int) -> Iterator[int]:
        """One document of each other class that has a passage similar to one around this place. Joins these classes."""
        if not self.rows or len(own) < self.width:
            return
        if self.codes is None:
            self._index()
        while label in self.joined:
            label = self.joined[label]
        if (self.labels == label).all():
            return
        for k in self._likely(own, self.labels != label):
            if self.labels[k] == label:
                continue
            doc_id, _, other, match_at = self.rows[k]
            first, last = exact_run(own, other, at, match_at)
            if last - first + 1 >= self.width or next(similar_parts(own, other, self.width, self.least), None):
                self.joined[int(self.labels[k])] = label
                self.labels[self.labels == self.labels[k]] = label
                yield doc_id

    def _likely(self, own: np.ndarray, other: np.ndarray) -> list[int]:
        """Places of ``other`` classes that may have a similar passage, the most similar first.

        Both passages need the share ``least`` of common shingles, and the shorter one needs ``2 * least / (1 + least)``.
        """
        place = np.minimum(np.searchsorted(self.known, own), len(self.known) - 1)
        known = self.known[place] == own
        shared = members(place[known], len(self.known))[self.codes]
        there = [self._richest(shared, least) for least in (self.least, self.surely)]
        likely = np.flatnonzero(other & (there[0] >= 0))
        found, step = [], max((1 << 22) // len(own), 1)
        for k in range(0, len(likely), step):
            some = likely[k : k + step]
            at = np.flatnonzero(shared & members(some, len(self.rows))[self.row])
            table = np.zeros((len(some), len(own)), dtype=bool)
            kinds, codes = np.unique(place, return_inverse=True)
            table[np.searchsorted(some, self.row[at]), np.searchsorted(kinds, self.codes[at])] = True
            here = table[:, codes] & known
            both = (richest(here, self.least, self.width) >= 0) & (
                (richest(here, self.surely, self.width) >= 0) | (there[1][some] >= 0)
            )
            found.append(some[both])
        found = np.concatenate([likely[:0], *found])
        return found[np.argsort(-there[1][found], kind="stable")].tolist()

    def _richest(self, shared: np.ndarray, least: float) -> np.ndarray:
        """``richest`` for each place."""
        gain = np.where(shared, 1 - least, -least)
        # A loss that no stretch makes up for keeps stretches within their place.
        gain[self.borders] = -self.longest
        return np.maximum.reduceat(_margins(gain, self.width), self.starts)


def _margins(gain: np.ndarray, width: int) -> np.ndarray:
    """The largest sum of at least ``width`` successive gains that ends at each place, rounded up a little."""
    total = np.cumsum(gain, axis=-1)
    before = np.minimum.accumulate(total - gain, axis=-1)
    best = np.full(gain.shape, -1.0)
    best[..., width - 1 :] = total[..., width - 1 :] - before[..., : gain.shape[-1] - width + 1] + 1e-3
    return best


def richest(shared: np.ndarray, least: float, width: int) -> np.ndarray:
    """By how much the best stretch of each row exceeds the share ``least``; below zero if none reaches it."""
    return _margins(np.where(shared, 1 - least, -least), width).max(axis=-1)


def _common_places(links: DataFrame, places: DataFrame) -> DataFrame:
    """All places ``own`` and ``lead`` of one anchor in two linked documents."""
    places = places.select("value", F.struct(*PLACE).alias("place"))
    own = links.join(places.withColumnRenamed("place", "own"), F.col("doc_id") == F.col("own.doc_id"))
    lead = places.withColumnRenamed("place", "lead").withColumn("match_doc_id", F.col("lead.doc_id"))
    return own.join(lead, ["match_doc_id", "value"]).select("own", "lead")


def _nearest(words: str, count: int) -> str:
    """SQL: the first ``count`` of the eight words that ``_next_words`` told."""
    return f"{words} & {(1 << min(8 * count, 63)) - 1}L"


def _whole_copies(texts: DataFrame) -> DataFrame:
    """Documents whose whole text another one has too, as ``match_doc_id``, with the one that stands for them."""
    groups = exact_groups(texts).where("keep_id != doc_id")
    return groups.select(F.col("keep_id").alias("doc_id"), F.col("doc_id").alias("match_doc_id")).distinct()


def _in_several(anchors: DataFrame) -> DataFrame:
    """The anchors that more than one document has, with the first of their places as ``lead``."""
    same = Window.partitionBy("value")
    lead, high = F.min(F.struct(*PLACE)).over(same), F.max("doc_id").over(same)
    return anchors.select("*", lead.alias("lead"), high.alias("high")).where("lead.doc_id < high").drop("high")


def _verified(texts: DataFrame, met: DataFrame, shingle_words: int, width: int, similarity: float, anchor: int) -> DataFrame:
    """The similar passages around the anchors that pairs of documents have in common."""
    # A passage may reach this far beyond its outermost anchors.
    around = width + SHIFT
    by_pair = met.repartition("doc_id", "match_doc_id").sortWithinPartitions("doc_id", "match_doc_id", "c", "mc")
    found = stored(by_pair.mapInArrow(_chains(2 * width), CANDIDATE), "candidates")
    key = F.struct("doc_id", "match_doc_id", "number")
    here_side = F.struct(key.alias("pair"), F.lit(0).alias("side"), F.col("c").alias("l"), "c", "r")
    there_side = F.struct(key.alias("pair"), F.lit(1).alias("side"), F.col("ml").alias("l"), F.col("mc").alias("c"), F.col("mr").alias("r"))
    wanted = (
        found.select(F.explode(F.array(here_side, there_side)).alias("s"))
        .groupBy(
            F.when(F.col("s.side") == 0, F.col("s.pair.doc_id")).otherwise(F.col("s.pair.match_doc_id")).alias("of"),
            F.pmod(F.xxhash64("s.pair.doc_id"), F.lit(PARTNER_GROUPS)).alias("partners"),
        )
        .agg(F.collect_list("s").alias("stretches"))
    )
    part = "doc_id long, match_doc_id long, number long, side int, l int, c int, words string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, own in zip(batch.column(0), batch.column(1), strict=True):
                data = np.frombuffer((text.as_py() + "\n").encode(), dtype=np.uint8)
                starts, ends = word_spans(data)
                raw = data.tobytes()
                rows = []
                for s in own.as_py():
                    left = max(s["l"] - around, 0)
                    last = min(s["r"] + anchor + around, len(ends)) - 1
                    if left <= last:
                        rows.append((*s["pair"].values(), s["side"], left, s["c"], raw[starts[left] : ends[last]].decode()))
                if rows:
                    yield _batch(list(zip(*rows, strict=True)), part)

    parts = stored(
        texts.dropDuplicates(["doc_id"]).join(wanted, F.col("doc_id") == F.col("of")).select("text", "stretches").mapInArrow(cut, part),
        "stretches",
    )
    pair = ["doc_id", "match_doc_id", "number"]
    here = parts.where("side = 0").drop("side")
    there = parts.where("side = 1").drop("side").withColumnsRenamed({"l": "ml", "c": "mc", "words": "match"})

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        more = shingle_words
        for batch in batches:
            rows = []
            numbers = zip(*(batch.column(k).to_pylist() for k in ("doc_id", "match_doc_id", "l", "c", "ml", "mc")), strict=True)
            both = zip(shingles_of(batch.column("words"), more), shingles_of(batch.column("match"), more), strict=True)
            for (doc_id, match, left, centre, match_left, match_centre), (own, other) in zip(numbers, both, strict=True):
                parts = list(similar_parts(own, other, width, similarity))
                a, b = exact_run(own, other, centre - left, match_centre - match_left)
                if b - a + 1 >= width and not any(start <= a and b <= end for start, end, *_ in parts):
                    shift = (match_centre - match_left) - (centre - left)
                    parts.append((a, b, a + shift, b + shift, 1.0))
                for a, b, c, d, like in parts:
                    rows.append((doc_id, left + a, b - a + more, match, match_left + c, d - c + more, like))
            yield _batch(list(zip(*rows, strict=True)) if rows else [()] * 7, FOUND)

    columns = ["doc_id", "match_doc_id", "l", "c", "words", "ml", "mc", "match"]
    passages = stored(here.join(there, pair).select(columns).mapInArrow(verify, FOUND).distinct(), "passages")
    release(found, parts)
    return passages
