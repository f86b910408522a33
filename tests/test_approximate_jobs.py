"""Approximate jobs stay within their stated error of the exact answer."""
import bisect

from conftest import data_dir, duck
from runorder.plans import quality


def test_distinct_drivers_within_five_percent(spark):
    base = data_dir("sf0.01")
    got = {r.year: r.drivers for r in quality.approx_distinct_drivers_per_year(spark, base).collect()}
    exact = dict(duck(base).execute(quality.APPROX_DISTINCT_DRIVERS_PER_YEAR_SQL).fetchall())
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def test_gap_quantiles_within_one_percent_of_rank(spark):
    base = data_dir("sf0.01")
    con = duck(base)
    gaps_sql = quality.APPROX_EVENT_GAP_QUANTILES_SQL.rsplit("SELECT session_type, count(*)", 1)[0] + \
        "SELECT session_type, list(gap ORDER BY gap) FROM typed GROUP BY session_type"
    exact = dict(con.execute(gaps_sql).fetchall())
    got = {r.session_type: r for r in quality.approx_event_gap_quantiles(spark, base).collect()}
    assert set(got) == set(exact)
    for t, gaps in exact.items():
        row = got[t]
        assert row.gaps == len(gaps)
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            lo, hi = bisect.bisect_left(gaps, value - 1e-9), bisect.bisect_right(gaps, value + 1e-9)
            target = q * len(gaps)
            slack = 0.01 * len(gaps) + 1
            assert lo - slack <= target <= hi + slack
