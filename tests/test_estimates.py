"""Queries that estimate: each value must lie within its allowed error of the exact answer."""

import math

import duckdb
import pytest

from helpers import sf_dir
from record_bridge.plans import log, reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_missing_codes_within_five_percent(spark, folder):
    got = {r.sourceFile: r.distinct_estimate for r in reports.unmatched_code_cardinality(spark, sf_dir(folder)).collect()}
    con = duckdb.connect()
    for t in ("legacy_records", "branches"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir(folder)}/{t}.parquet'")
    exact = dict(con.execute(reports.UNMATCHED_CODE_CARDINALITY_EXACT_SQL).fetchall())
    assert set(got) == set(exact)
    for f, n in exact.items():
        assert abs(got[f] - n) <= 0.05 * n, (f, got[f], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lag_quantiles_within_rank_tolerance(spark, folder):
    got = {r.key: r for r in log.lag_quantiles(spark, sf_dir(folder)).collect()}
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT key, epoch_us(addedAt) / 1000.0 - score FROM '{sf_dir(folder)}/scored_log.parquet'"
    ).fetchall()
    lags = {}
    for k, v in rows:
        lags.setdefault(k, []).append(v)
    assert set(got) == set(lags)
    for k, values in lags.items():
        values.sort()
        n = len(values)
        assert got[k].members == n

        def exact(q):
            return values[min(n, max(1, math.ceil(q * n))) - 1]

        for q, v in ((0.5, got[k].p50), (0.95, got[k].p95), (0.99, got[k].p99)):
            assert exact(max(q - 0.01, 0)) - 1e-6 <= v <= exact(min(q + 0.01, 1)) + 1e-6, (k, q, v)
