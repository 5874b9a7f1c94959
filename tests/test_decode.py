"""Decoding message payloads: field typing, corrupt marking and quarantine reasons."""

from __future__ import annotations

import datetime as dt

import model as M
import pytest
from helpers import assert_same
from pyspark.sql import types as T

from contrail.sources.messages import decode_messages, quarantine_messages

MSG_SCHEMA = T.StructType([
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])

# Made-up payloads covering each decoding rule.
CASES = [
    (b'{"hex": 123456, "reg_number": "N1", "alt": 5, "updated": 7}', None),
    (b'{"hex": "A", "alt": "5939", "speed": 12}', "bad_field"),
    (b'{"position": {"lat": "n/a", "lon": 3}, "reg_number": "N2"}', "bad_field"),
    (b'{"speed": 1.5}', "bad_field"),
    (b'{"speed": 3000000000}', "bad_field"),
    (b'{"speed": "12"}', "bad_field"),
    (b'{"position": {"lat": NaN, "lon": 1.0}, "reg_number": "N3"}', None),
    (b'{"Reg_Number": "N4", "note": "x"}', None),
    (b'{"hex": "x", "position": {"lat": -', "not_object"),
    (b'[{"hex": "x"}]', "not_object"),
    (b"not json", "not_object"),
    (b"   ", "not_object"),
    (b"", "empty"),
    (None, "empty"),
    (b'{"flag": "\xff\xfeDE", "lat": 1.0, "lng": 2.0}', None),
    (b'{"position": null, "v_speed": -3}', None),
    (b'{"hex": {"a": 1}, "reg_number": "N5"}', "bad_field"),
    (b'{"flag": true, "status": ["x"]}', "bad_field"),
    (b'{"status": "true", "flag": "[x", "hex": "{abcd"}', None),
    (b'{"flag": false, "alt": NaN}', "bad_field"),
    (b'{"hex": "ABCDEF"} trailing', "not_object"),
    (b'{"hex": "ABCDEF"}\n', None),
    (b'{"hex": 1.50, "reg_number": 0.10, "flag": 1E5, "status": -0, "dep_iata":-2.5e+07 ,"alt": 1.50, "speed": 3}', None),
    (b'{"note": "the \\"hex\\": 1.50, of it", "hex": 12345678901234567890123}', None),
    (b'{"hex": "ABCDEF", "flag": \'US\'}', "not_object"),
    (b'{"hex": "AB\tDEF", "alt": 5}', "not_object"),
    (b'{"hex": "ABCDEF", "hex": "ABCDEF", "speed": "fast"}', "bad_field"),
]


@pytest.fixture(scope="module")
def messages(spark):
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(0, i, ts, "flight", p) for i, (p, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, MSG_SCHEMA)


def test_fields_follow_the_model(messages):
    got = decode_messages(messages).collect()
    expected = []
    for i, (payload, _) in enumerate(CASES):
        fields, _reason = M.decode(payload)
        expected.append({"msg_offset": i, **fields})
    assert_same(got, expected, ["msg_offset", *M.NAMES])


def test_quarantine_reasons(messages):
    got = {r.msg_offset: r.reason for r in quarantine_messages(messages).collect()}
    expected = {i: reason for i, (_, reason) in enumerate(CASES) if reason}
    assert got == expected


def test_numbers_in_text_fields_keep_their_text(messages):
    row = decode_messages(messages).where("msg_offset = 0").first()
    assert row.hex == "123456" and row.alt == 5.0 and row.updated == 7


def test_truncated_object_nulls_every_field(messages):
    row = decode_messages(messages).where("msg_offset = 8").first()
    assert all(row[c] is None for c in M.NAMES)


# Made-up payloads that a lenient parser would read wrongly: the reason and the fields that remain.
STRICT = [
    ('{"alt": "NaN", "hex": "A"}', "bad_field", {"hex": "A"}),
    ('{"alt": "Infinity", "dir": 2.0}', "bad_field", {"dir": 2.0}),
    ('{"position": {"lat": "NaN", "lon": 2.0}}', "bad_field", {"position": (None, 2.0)}),
    ("{'hex': 'ABCDEF'}", "not_object", {}),
    ('{"hex": "A"}{"hex": "B"}', "not_object", {}),
    ('{"hex": "A"} x}', "not_object", {}),
    ('{"hex": "A"}}', "not_object", {}),
    ('{"status": "landed", "extra": {"status": true}}', None, {"status": "landed"}),
    ('{"status": true, "hex": "A"}', "bad_field", {"hex": "A"}),
    (" {} ", None, {}),
]


def test_lenient_readings_are_refused(spark):
    when = dt.datetime(2026, 3, 1)
    rows = [(0, i, when, "flight", text.encode()) for i, (text, _, _) in enumerate(STRICT)]
    messages = spark.createDataFrame(rows, MSG_SCHEMA)
    reasons = {r.msg_offset: r.reason for r in quarantine_messages(messages).collect()}
    decoded = {r.msg_offset: r.asDict() for r in decode_messages(messages).collect()}
    known = {"partition_id", "msg_offset", "msg_ts", "topic"}
    for i, (text, reason, fields) in enumerate(STRICT):
        assert reasons.get(i) == reason, text
        assert {k: v for k, v in decoded[i].items() if k not in known and v is not None} == fields, text
