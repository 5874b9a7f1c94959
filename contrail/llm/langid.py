"""Language identification by error-correcting output codes over character n-grams.

Each language gets a binary codeword, far from all others. One classifier per
bit, linear in hashed byte n-grams, tells the languages with a one from those
with a zero. A text's bit margins are compared with every codeword by a
margin-weighted loss; the nearest codeword names the language, and a runner-up
that is nearly as near marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.work import stored

GRAMS = (3,)
BUCKETS = 1 << 14
UNDETERMINED = "und"
#: Mean loss of a bit above which a text is far from every codeword. Bits that tell nothing lose log(2) = 0.69. Of 4,500
#: held-out documents in four languages, some of them mixed, the farthest lost 0.43; random letters lose 0.58 or more.
FAR = 0.5
#: Texts are taken in runs of about this many bytes, which bounds a task's memory.
RUN_BYTES = 2_000_000


def codewords(n: int) -> np.ndarray:
    """One row of -1/+1 bits for each of ``n`` languages.

    Up to seven languages take the exhaustive code: every way to split them in two. More take pseudo-random rows of
    8 * log2(n) + 16 bits, whose distances concentrate around half the length.
    """
    if n <= 7:
        splits = [[1 if k == 0 or (bits >> (k - 1)) & 1 else -1 for k in range(n)] for bits in range((1 << max(n - 1, 0)) - 1)]
        return np.array(splits or [[1] * n], dtype=np.float32).T
    bits = 8 * int(np.ceil(np.log2(n))) + 16
    return np.random.default_rng(n).choice(np.array([-1, 1], dtype=np.float32), size=(n, bits))


def letters_only(texts: pa.Array) -> pa.Array:
    """Lower-case words between single spaces; everything but letters is a separator."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    return pc.replace_substring_regex(texts, r"[^\pL\pM]+", " ")


def grams(data: np.ndarray) -> Iterator[np.ndarray]:
    """Hash buckets of the n-grams that begin at each byte, one array for each n."""
    value = data.astype(np.uint32)
    for n in range(2, max(GRAMS) + 1):
        value = value[:-1] * np.uint32(0x01000193) ^ data[n - 1 :]
        if n in GRAMS:
            yield ((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)).astype(np.int32)


def runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of successive runs of cleaned texts, with the end of each text."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + RUN_BYTES, side="right")))
        part = texts.slice(start, end - start)
        data = np.frombuffer("".join(part.to_pylist()).encode(), dtype=np.uint8)
        yield data, sizes[start:end] - before
        start = end


def count_grams(labelled: DataFrame) -> DataFrame:
    """Per language and n-gram bucket, how often it occurs. ``labelled`` has ``text`` and ``lang``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1)
            for lang in pc.unique(langs).to_pylist():
                total = totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                for data, _ in runs(letters_only(batch.column(0).filter(pc.equal(langs, lang)))):
                    for found in grams(data):
                        total += np.bincount(found, minlength=BUCKETS)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "bucket": at, "n": total[at]})

    counted = labelled.select("text", "lang").mapInArrow(task, "lang string, bucket long, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Codewords of the learned languages and the weights of the bit classifiers."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        self.code = codewords(len(self.languages))
        if not self.languages:
            return
        shares = np.array([counts[lang] / max(counts[lang].sum(), 1) for lang in self.languages])
        smooth = 0.1 / BUCKETS
        weights = []
        for bit in self.code.T:
            ones, zeros = shares[bit > 0], shares[bit < 0]
            one = ones.mean(axis=0) if len(ones) else np.zeros(BUCKETS)
            zero = zeros.mean(axis=0) if len(zeros) else np.zeros(BUCKETS)
            weights.append(np.log((one + smooth) / (zero + smooth)))
        self.weights = np.array(weights, dtype=np.float32).T.copy()

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Mean weight of each text's n-grams for every bit."""
        sums, sizes = [], []
        for data, ends in runs(texts):
            total = np.zeros((len(ends), self.weights.shape[1]), dtype=np.float64)
            starts = np.concatenate([[0], ends[:-1]])
            for n, found in zip(GRAMS, grams(data), strict=True):
                # N-grams that reach into the next text count for neither.
                last = np.maximum(ends - (n - 1), starts)
                full = np.flatnonzero(last > starts)
                if len(full):
                    bounds = np.stack([starts[full], last[full]], axis=1).ravel()
                    bounds = bounds[:-1] if bounds[-1] >= len(found) else bounds
                    total[full] += np.add.reduceat(self.weights[found], bounds, axis=0)[::2]
            sums.append(total)
            sizes.append(sum(np.maximum(ends - starts - (n - 1), 0) for n in GRAMS))
        if not sums:
            return np.zeros((0, self.weights.shape[1]))
        return np.concatenate(sums) / np.maximum(np.concatenate(sizes), 1)[:, None]

    def losses(self, clean: pa.Array) -> np.ndarray:
        """Distance of each cleaned text from every codeword.

        A bit that disagrees with a codeword costs about its margin, one that agrees next to nothing.
        """
        return np.logaddexp(0, -self.margins(clean)[:, None, :] * self.code[None]).sum(axis=2)

    def knows(self, texts: pa.Array) -> np.ndarray:
        """Whether each text has letters and, if any language was learned, is near one of them."""
        clean = letters_only(texts)
        has_letters = pc.match_substring_regex(clean, r"\pL").to_numpy(zero_copy_only=False)
        if not self.languages:
            return has_letters
        return has_letters & (self.losses(clean).min(axis=1) <= FAR * self.code.shape[1])

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and ambiguity of each text."""
        clean = letters_only(texts)
        has_letters = pc.match_substring_regex(clean, r"\pL").to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
        loss = self.losses(clean)
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        score = np.where(has_letters, chance.max(axis=1), 0.0)
        close = np.sort(chance, axis=1)[:, -2] > 0.25 * chance.max(axis=1) if len(self.languages) > 1 else np.zeros(len(best), bool)
        names = [self.languages[k] if ok else UNDETERMINED for k, ok in zip(best, has_letters, strict=True)]
        return names, score, close & has_letters


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the bit classifiers on every labelled text.

    The corpus is reduced to one count per language and n-gram bucket before
    anything reaches the driver: at most languages x 16,384 numbers. Rows with a
    null label are left out; without labels, every prediction is ``und``.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL")
    counts: dict[str, np.ndarray] = {}
    for lang, bucket, n in stored(count_grams(rows), "language-grams").toLocalIterator():
        counts.setdefault(lang, np.zeros(BUCKETS))[bucket] = n
    return LanguageModel(counts)


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct column ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for a text column.

    Null texts and texts without a letter are ``und`` with score 0. Only the text
    is looked at, so repeated texts get the same answer.
    """

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        names, score, close = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(close, pa.bool_())],
                                          names=["lang_pred", "score", "ambiguous"])

    return predict(text)


def in_known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language, with their own columns unchanged.

    Texts between two languages stay. If no language was learned, every text with a letter stays.
    """

    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        return pa.array(model.knows(texts), pa.bool_())

    rows = docs.select(F.struct("*").alias("doc"))
    return rows.where(known(F.col("doc")[text_col])).select("doc.*")
