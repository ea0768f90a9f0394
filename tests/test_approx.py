"""Approximate queries stay within their stated error of the exact values."""

import pytest

from reposcope.plans import change_log
from reposcope.plans.sql_fragments import path_key_sql
from tests.compare import data_dir, duckdb_result


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_paths_within_error(spark, scale):
    sf001 = data_dir(scale)
    got = {r.repo_id: r.approx_paths for r in change_log.approx_distinct_paths(spark, sf001).collect()}
    exact_sql = f"""
      SELECT repo_id, count(DISTINCT {path_key_sql('path')}) AS n FROM file_versions
      WHERE repo_id IS NOT NULL AND path IS NOT NULL GROUP BY repo_id"""
    want = {int(r.repo_id): r.n for r in duckdb_result(exact_sql, sf001).itertuples()}
    overall = duckdb_result(f"""
      SELECT count(*) AS n FROM (SELECT DISTINCT repo_id, {path_key_sql('path')} FROM file_versions
      WHERE repo_id IS NOT NULL AND path IS NOT NULL)""", sf001).n[0]
    want[None] = overall
    assert set(got) == set(want)
    for key, exact in want.items():
        assert abs(got[key] - exact) <= (2 if exact < 40 else 0.05 * exact), (key, got[key], exact)


def test_lag_quantiles_rank_within_one_percent(spark, sf001):
    got = change_log.approx_report_lag_quantiles(spark, sf001).collect()
    lags = duckdb_result("""
      SELECT regexp_replace(lower(mirror), '\\.+$', '') AS mirror,
             date_diff('second', committed_at, observed_at) AS lag
      FROM (SELECT DISTINCT * FROM file_versions)
      WHERE committed_at <> TIMESTAMP '1970-01-01 00:00:00'""", sf001)
    by_mirror = {m: sorted(g.lag.tolist()) for m, g in lags.groupby("mirror")}
    assert {r.mirror for r in got} == set(by_mirror)
    for r in got:
        values = by_mirror[r.mirror]
        n = len(values)
        lo = sum(1 for v in values if v < r.lag_seconds) + 1
        hi = sum(1 for v in values if v <= r.lag_seconds)
        target = r.q * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r, lo, hi, n)
