"""Vectorised word and shingle hashing over the UTF-8 bytes of many texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in runs of about this many bytes, which bounds a task's memory.
RUN_BYTES = 1_000_000
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(20)
#: A random number for each byte value; A-Z share those of a-z.
BYTES = _RANDOM.integers(1, 1 << 63, size=256, dtype=np.uint64)
BYTES[ord("A") : ord("Z") + 1] = BYTES[ord("a") : ord("z") + 1]
#: An odd number and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of a number modulo 2**64, extended as longer inputs come."""

    def __init__(self, base: int):
        self.base, self.known = base, np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> np.ndarray:
        if n > len(self.known):
            factors = np.full(max(n, 2 * len(self.known)), self.base, dtype=np.uint64)
            factors[0] = 1
            self.known = np.cumprod(factors, dtype=np.uint64)
        return self.known[:n]


UP, DOWN = Powers(FACTOR), Powers(INVERSE)


def prefix_hashes(data: np.ndarray, values: np.ndarray = BYTES) -> np.ndarray:
    """Running polynomial hash: ``slice_hashes`` reads the hash of any slice from it."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * UP(len(data)), out=out[1:])
    return out


def slice_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((prefix[ends] - prefix[starts]) * DOWN(len(prefix))[starts] + (ends - starts).astype(np.uint64))


def texts_in_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of successive runs of texts, each text followed by a line break, and the texts' starts and last end.

    Null texts are empty.
    """
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    ends = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        before = ends[start] - sizes[start]
        end = max(start + 1, int(np.searchsorted(ends, before + RUN_BYTES, side="right")))
        data = np.frombuffer(("\n".join(texts.slice(start, end - start).to_pylist()) + "\n").encode(), dtype=np.uint8)
        yield data, np.concatenate([[0], ends[start:end] - before])
        start = end


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that are not white space. ``data`` ends with white space."""
    space = SPACES[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(data) and not space[0]:
        edges = np.concatenate([[0], edges])
    return edges[::2], edges[1::2]


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``n`` words, A-Z lower-cased.

    A text with fewer words has one hash, of all its words.
    """
    for data, borders in texts_in_runs(texts):
        starts, ends = word_spans(data)
        words = slice_hashes(prefix_hashes(data), starts, ends)
        runs = np.zeros(max(len(words) - n + 1, 0), dtype=np.uint64)
        for k in range(n):
            runs = mix(runs * np.uint64(FACTOR) + words[k : k + len(runs)])
        firsts = np.searchsorted(starts, borders).tolist()
        for a, b in zip(firsts[:-1], firsts[1:], strict=True):
            if b - a < n:
                few = np.full(min(b - a, 1), b - a, dtype=np.uint64)
                for k in range(a, b):
                    few = mix(few * np.uint64(FACTOR) + words[k : k + 1])
                yield few
                continue
            own = np.sort(runs[a : b - n + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
