"""Personal data in text: cues found by an Aho-Corasick automaton, boundaries by local parsers.

One pass of the automaton finds at-signs, plus signs, digits, URL schemes and
words that introduce an identifier. From each cue a parser expands to the
boundaries of an email address, network address, card number, phone number,
bank account or URL with a login, and validates it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "login")
#: Cue text and the parser it starts.
CUES = {"@": "at", "+": "plus", "://": "scheme", "IBAN": "account", "iban": "account"} | {str(d): "digit" for d in range(10)}
SCHEMA = "doc_id long, " + ", ".join(f"n_{k} long" for k in BASE_KINDS) + ", base_sha256 string, spans string"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
ACCOUNT = re.compile(r"[\s:#]*([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def iban(text: str) -> bool:
    """ISO 13616 check digits."""
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for cue, parser in CUES.items():
        found.add_word(cue, (len(cue), parser))
    found.make_automaton()
    return found


def spans(text: str, cues) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything found, ordered by kind as in ``KINDS``, then by start.

    Within a kind, matches are leftmost and never overlap. A candidate that
    fails validation still uses up its characters.
    """
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where the next match of a kind may begin
    run_end = 0

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            found[kind].append((start, end))

    for last, (length, parser) in cues.iter(text):
        at = last - length + 1
        if parser == "digit":
            if at < run_end and at >= free["ip"] and at >= free["card"]:
                continue  # inside a run of digits that was already tried
            run_end = max(run_end, DIGITS.match(text, at).end())
            if at >= free["ip"] and (m := ADDRESS.match(text, at)):
                take("ip", at, m.end(), all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))))
            if at >= free["card"] and (m := CARD.match(text, at)):
                digits = re.sub("[ -]", "", m[0])
                take("card", at, m.end(), 13 <= len(digits) <= 19 and luhn(digits))
        elif parser == "at":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at)):
                take("email", start, m.end(), True)
        elif parser == "plus":
            if at >= free["phone"] and (m := PHONE.match(text, at)):
                take("phone", at, m.end(), 9 <= sum(map(str.isdigit, m[0])) <= 15)
        elif parser == "scheme":
            start = at
            while start > free["login"] and text[start - 1].isalpha():
                start -= 1
            if start < at and (m := LOGIN.match(text, at)):
                take("login", start, m.end(), True)
        elif at >= free["iban"] and (m := ACCOUNT.match(text, last + 1)):
            take("iban", m.start(1), m.end(1), iban(m[1]))
    return [(kind, start, end) for kind in KINDS for start, end in found[kind]]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns per row ``doc_id``, the counts ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone``, ``base_sha256`` (digest of the spans of these four kinds) and
    ``spans``, every span as ``kind:start:end`` in code points, end exclusive,
    comma-joined. Bank accounts (``iban``) and URLs that hold a login (``login``)
    are in ``spans`` only. A null text counts as empty and gives no spans; null
    ids and repeated rows are reported as they come; an empty table gives no
    rows; other columns are ignored.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cues = automaton()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                got = spans(text.as_py() or "", cues)
                told = [f"{k}:{a}:{b}" for k, a, b in got]
                base = [t for t, (k, _, _) in zip(told, got, strict=True) if k in BASE_KINDS]
                counts = [sum(k == kind for k, _, _ in got) for kind in BASE_KINDS]
                rows.append((*counts, hashlib.sha256(",".join(base).encode()).hexdigest(), ",".join(told)))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 6
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]],
                names=[part.split()[0] for part in SCHEMA.split(", ")],
            )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(task, SCHEMA)
