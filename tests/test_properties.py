"""Properties: latest-row-per-key ignores partitioning, and encoding then decoding a report is exact."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from contrail.operators.latest import latest_per_key

KEYS = st.sampled_from(["N1", "N2", "N3", "QZ-K7FA", None])
ROWS = st.lists(st.tuples(KEYS, st.integers(0, 50), st.text(max_size=3)), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 7))
def test_latest_per_key_ignores_partitioning(spark, rows, parts):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t int, seq int, v string").repartition(parts)
    got = {r.k: (r.t, r.seq, r.v) for r in latest_per_key(df, "k", ["t", "seq"], ["k", "t", "seq", "v"]).collect()}
    want = {}
    for k, t, i, v in data:
        if k not in want or (t, i) > want[k][:2]:
            want[k] = (t, i, v)
    assert got == want


FLOATS = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
TEXT = st.one_of(st.none(), st.text(max_size=8))
INTS = st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1))
