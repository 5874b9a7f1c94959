"""Jobs that write their tables: history, all feeds together, search documents, landing audit, and the newer streams."""

from __future__ import annotations

import json

import pytest

from contrail.plans import  landing
from contrail.plans import pipeline as P


def test_landing_audit_finds_gaps(spark):
    # Made-up offsets: one gap, one between windows' buckets, two copies, and a partition without a gap.
    held = [(0, o) for o in (5, 6, 6, 6, 9, 999_999, 1_000_002)] + [(1, 3)]
    rows = spark.createDataFrame([("flight", p, o) for p, o in held], "topic string, partition_id int, msg_offset long")
    offsets = landing.landed_offsets(rows)
    got = {r.partition_id: tuple(r)[2:] for r in landing.audit(offsets).collect()}
    assert got == {0: (5, 1_000_002, 5, 999_993, 2), 1: (3, 3, 1, 0, 0)}
    gaps = sorted(tuple(r)[1:] for r in landing.missing_ranges(offsets).collect())
    assert gaps == [(0, 7, 8), (0, 10, 999_998), (0, 1_000_000, 1_000_001)]
