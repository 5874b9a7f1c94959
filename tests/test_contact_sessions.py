"""Contact sessions and daily figures of the state stream against plain Python, for any batching and after replays."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random

import model as M
import pyarrow.parquet as pq
import pytest
from contrail.streaming import contacts
from contrail.streaming import jobs as J


def _arrived(row) -> int:
    return round((row["msg_ts"] - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def _plain_sessions(times: list[int], gap: int) -> list[tuple[int, int, int]]:
    found = []
    for t in sorted(times):
        if found and t - found[-1][1] <= gap:
            found[-1] = (found[-1][0], t, found[-1][2] + 1)
        else:
            found.append((t, t, 1))
    return found


@pytest.fixture(scope="module")
def expected_sessions(small_dir):
    rows = [r for r in M.pipeline(small_dir)["accepted"] if r["updated"] is not None]
    newest = max(_arrived(m) for m in M.messages(f"{small_dir}/flight_messages.parquet"))
    times, late = collections.defaultdict(list), []
    for r in rows:
        if _arrived(r) > (r["updated"] + 3600) * 1_000_000:
            late.append(r)
        else:
            times[r["reg_number"]].append(r["updated"])
    found = {(reg, a, b, n, newest > (b + 7200) * 1_000_000) for reg, own in times.items() for a, b, n in _plain_sessions(own, 3600)}
    return found, late


@pytest.mark.parametrize("parts", [1, 5])
def test_contact_sessions_for_any_batching(spark, small_dir, scratch, expected_sessions, parts):
    """The last file lands after a restart, and the last batch runs twice."""
    found, late = expected_sessions
    data = f"{scratch}/data"
    os.makedirs(data)
    pq.write_table(pq.read_table(f"{small_dir}/airports.parquet"), f"{data}/airports.parquet")
    table = pq.read_table(f"{small_dir}/flight_messages.parquet").sort_by([(c, "ascending") for c in ("msg_ts", "partition_id", "msg_offset")])
    run = J.StreamRun(checkpoint=f"{scratch}/checkpoint", out_dir=f"{scratch}/out", max_files_per_trigger=1)
    cuts = [k * table.num_rows // parts for k in range(parts + 1)]
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        pq.write_table(table.slice(a, b - a), f"{data}/flight_messages{f'-{k}' if k else ''}.parquet")
        if k in (0, parts - 2, parts - 1):
            contacts.start_contact_sessions(spark, data, run).awaitTermination()
    for name in os.listdir(f"{run.checkpoint}/commits"):
        if name.strip(".").removesuffix(".crc") == str(parts - 1):
            os.remove(f"{run.checkpoint}/commits/{name}")
    contacts.start_contact_sessions(spark, data, run).awaitTermination()
    assert sorted(tuple(r) for r in contacts.read_contact_sessions(spark, run.out_dir).collect()) == sorted(found)
    set_aside = spark.read.parquet(f"{run.out_dir}/late")
    assert set_aside.count() == len(late) > 0
    if parts > 1:
        still = spark.read.parquet(f"{run.out_dir}/open/batch={parts - 1}")
        assert still.count() == sum(not s[-1] for s in found) < len(found) / 4
