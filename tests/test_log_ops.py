"""Scored-log operators against brute-force versions, and stream jobs' failure handling."""

import datetime
import os
import sys
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from record_bridge.operators.scored_log import decode_log, late_arrivals

cloudpickle.register_pickle_by_value(sys.modules[__name__])

T0 = datetime.datetime(2026, 10, 1)


def log_frame(spark, rows):
    return spark.createDataFrame(
        [(k, m, float(s), T0 + datetime.timedelta(microseconds=t)) for k, m, s, t in rows],
        "key string, member string, score double, addedAt timestamp_ntz",
    )


def brute_late(rows):
    out = set()
    for k, m, s, t in rows:
        earlier = [s2 for _, _, s2, t2 in rows if t2 < t]
        if earlier and s < max(earlier):
            out.add((m, float(s), float(max(earlier))))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 12)), min_size=1, max_size=40))
def test_late_arrivals_match_brute_force(spark, pairs):
    # made-up log: small score and write-time domains so that ties are common
    rows = [("k", f"m{i}", s, t) for i, (s, t) in enumerate(pairs)]
    got = {(r.member, r.score, r.prior_max) for r in late_arrivals(log_frame(spark, rows), rows_per_range=3, min_ranges=2).collect()}
    assert got == brute_late(rows)


def test_late_arrivals_with_one_write_time_holding_a_third_of_the_log(spark):
    # made-up log: 30 members written at time 5, the others spread before and after it
    rows = [("k", f"h{i}", (i * 7) % 23, 5) for i in range(30)]
    rows += [("k", f"e{i}", (i * 5) % 31, i % 5) for i in range(30)]
    rows += [("k", f"l{i}", (i * 3) % 29, 6 + i % 9) for i in range(30)]
    got = {(r.member, r.score, r.prior_max) for r in late_arrivals(log_frame(spark, rows), rows_per_range=10, min_ranges=4).collect()}
    assert got == brute_late(rows)
    assert any(m.startswith("h") for m, _, _ in got)


def write_log(folder, name, rows):
    table = pa.table({"key": [r[0] for r in rows], "member": [r[1] for r in rows], "score": [float(r[2]) for r in rows]})
    pq.write_table(table, os.path.join(folder, name + ".parquet"))


class DownTransport:
    """Always answers 500 (a stand-in for a failing document service)."""

    def __init__(self, url, timeout):
        pass

    def post(self, body, content_type):
        return 500

    def close(self):
        pass


def test_an_empty_log_has_no_late_arrivals(spark):
    from record_bridge.operators.scored_log import late_arrivals, late_arrivals_per_key

    log = spark.createDataFrame([], "key string, member string, score double, addedAt timestamp")
    assert late_arrivals(log).count() == 0
    assert late_arrivals_per_key(log).count() == 0
