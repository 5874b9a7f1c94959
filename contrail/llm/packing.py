"""Packing documents into training sequences by multiway differencing.

Documents are tokenised and cut into full sequences; what is left of each one
is a remainder shorter than a sequence. Blocks of remainders are divided into
windows by Karmarkar-Karp differencing: the two most uneven partial partitions
are merged again and again, the fullest windows of one onto the emptiest of
the other, until one near-even partition is left. Tokens above a window's
capacity are cut off and fill windows with room; when there is no room left they
go on to the next block, and in the end into one more window. Each task packs
what it reads, so nothing is shuffled and a repeated task gives the same result.
"""

from __future__ import annotations

import heapq
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
#: A lone space always begins a new token, so words between lone spaces have the same ids wherever they stand. Texts
#: with a space next to other white space are encoded in one piece.
WHITE = r"[\s\x{1c}-\x{1f}\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
SPACED_OUT = f"{WHITE} | {WHITE}"
#: How byte-level vocabularies of this family split text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ID_BYTES = 4
RUN_BYTES = 2_000_000

Piece = tuple  # (document's ids in the row, start, length)


def divide(sizes: list[int], windows: int) -> np.ndarray:
    """Window of each item, by Karmarkar-Karp differencing into ``windows`` near-equal sums."""
    if windows == 1 or not sizes:
        return np.zeros(len(sizes), dtype=np.int64)
    merges: dict[int, tuple[int, int, np.ndarray]] = {}
    heap = []
    for k, size in enumerate(sizes):
        sums = np.zeros(windows, dtype=np.int64)
        sums[0] = size
        heap.append((-size, k, sums))
    heapq.heapify(heap)
    node = len(sizes)
    while len(heap) > 1:
        _, a, fuller = heapq.heappop(heap)
        _, b, other = heapq.heappop(heap)
        sums = fuller + other[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        merges[node] = (a, b, order.astype(np.int32))
        heapq.heappush(heap, (-int(sums[0]), node, sums))
        node += 1
    labels = {node - 1: np.arange(windows, dtype=np.int32)}
    out = np.zeros(len(sizes), dtype=np.int64)
    for top in range(node - 1, -1, -1):
        own = labels.pop(top)
        if top < len(sizes):
            out[top] = own[0]
            continue
        a, b, order = merges.pop(top)
        before = np.empty(windows, dtype=np.int32)
        before[order] = own
        labels[a], labels[b] = before, before[::-1]
    return out


def fill(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows from ``pieces``, and the pieces that are left (under one window's worth)."""
    windows = sum(p[2] for p in pieces) // capacity
    if not windows:
        return [], pieces
    held: list[list[Piece]] = [[] for _ in range(windows)]
    for piece, k in zip(pieces, divide([p[2] for p in pieces], windows), strict=True):
        held[k].append(piece)
    excess: list[Piece] = []
    room = []
    for own in held:
        over = sum(p[2] for p in own) - capacity
        while over > 0:
            ids, start, length = own.pop()
            cut = min(over, length)
            if cut < length:
                own.append((ids, start, length - cut))
            excess.append((ids, start + length - cut, cut))
            over -= cut
        if over < 0:
            room.append((own, -over))
    for own, free in room:
        while free:
            ids, start, length = excess.pop()
            put = min(free, length)
            own.append((ids, start, put))
            if put < length:
                excess.append((ids, start + put, length - put))
            free -= put
    return held, excess


class Encoder:
    """Token ids of whole texts as little-endian 32-bit bytes, each distinct word of a batch encoded once.

    The ids are those of the ``tokenizers`` file. Its merges are run by tiktoken, which is several times faster; texts
    that hold one of the vocabulary's special tokens are left to ``tokenizers``. Texts are encoded in runs of about
    ``RUN_BYTES``, which bounds a task's memory.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        ranks = {
            bytes(byte[c] for c in token): k
            for token, k in self.tokenizer.get_vocab().items()
            if token not in self.special
        }
        self.merges = tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def whole_text(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        texts = pc.fill_null(texts, "")
        runs = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // RUN_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield from self.run(texts.slice(start, end - start))

    def run(self, texts: pa.Array) -> Iterator[bytes]:
        whole = pc.match_substring_regex(texts, SPACED_OUT)
        for s in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, s))
        lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        words = lists.flatten().dictionary_encode()
        encode = self.merges.encode_ordinary
        known = [array("I", encode(" " + w)).tobytes() for w in words.dictionary.to_pylist()]
        at, ends = words.indices.to_numpy(), np.cumsum(pc.list_value_length(lists).to_numpy()).tolist()
        start = 0
        for k, end in enumerate(ends):
            if whole[k].as_py():
                yield self.whole_text(texts[k].as_py())
            else:
                first = encode(words.dictionary[int(at[start])].as_py())
                yield array("I", first).tobytes() + b"".join([known[i] for i in at[start + 1 : end].tolist()])
            start = end


def pack(
    documents: Iterable[tuple[int, bytes]], capacity: int, end_id: int, block: int, first_sequence: int
) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` for a stream of (id, token ids)."""
    sequence = first_sequence
    end = np.array([end_id], dtype="<u4").tobytes()
    waiting: list[Piece] = []

    def rows(window: list[Piece]) -> Iterator[tuple]:
        nonlocal sequence
        at = 0
        for (doc_id, total, skipped, ids), start, length in window:
            part = ids[ID_BYTES * (start - skipped) : ID_BYTES * (start - skipped + length)]
            yield doc_id, start, length, zlib.crc32(part), total, sequence, at
            at += length
        sequence += 1

    for doc_id, ids in documents:
        ids += end
        total = len(ids) // ID_BYTES
        whole = total - total % capacity
        for start in range(0, whole, capacity):
            yield from rows([((doc_id, total, 0, ids), start, capacity)])
        if total > whole:
            waiting.append(((doc_id, total, whole, ids[ID_BYTES * whole :]), whole, total - whole))
        if len(waiting) >= block:
            full, waiting = fill(waiting, capacity)
            for window in full:
                yield from rows(window)
    full, waiting = fill(waiting, capacity)
    for window in [*full, waiting] if waiting else full:
        yield from rows(window)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    end_id: int = 0,
    block: int = 1024,
) -> DataFrame:
    """Pack whole documents, each followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the document's
    ids, ``ids_crc32`` of the piece, ``doc_tokens``, ``sequence_id`` and the piece's
    ``offset`` in its sequence. Every id lies in exactly one piece, and all
    sequences but the last of each task are full. A null or empty text is its end
    id alone. Repeated rows are packed as often as they occur, null ids stay null,
    an empty table gives no rows, and other columns are ignored. ``tokenizer_file``
    must be readable on every executor.
    """

    def task(batches):
        encode = Encoder(tokenizer_file)
        first = TaskContext.get().partitionId() << 36
        documents = (
            (doc_id, ids)
            for batch in batches
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1)), strict=True)
        )
        schema = pa.schema([(part.split()[0], pa.int64()) for part in SCHEMA.split(", ")])
        held: list[tuple] = []
        for row in pack(documents, capacity, end_id, block, first):
            held.append(row)
            if len(held) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*held, strict=True)], schema=schema)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*held, strict=True)], schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(task, SCHEMA)
