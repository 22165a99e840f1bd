"""Tests that approximate aggregates stay within their stated error bounds."""

from datetime import timedelta

import pytest

from taktline.plans import analytics
from tests.support import collect_rows, run_reference_sql


@pytest.fixture(params=["messy_plant", "medium_factory"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_durations_within_rank_error(spark, folder):
    stops = run_reference_sql("typed_stops", folder).query("stop_s > 0")
    durations_by_reason = {
        reason: rows.stop_s.to_numpy()
        for reason, rows in stops.groupby(stops.reason.str.upper())
    }
    result = collect_rows(analytics.approx_stop_quantiles(spark, folder))
    assert sorted(row[0] for row in result) == sorted(durations_by_reason)
    for reason, n_stops, n_over_limit, max_s, *quantiles in result:
        durations = durations_by_reason[reason]
        assert (n_stops, n_over_limit, max_s) == (
            len(durations),
            (durations >= 23_400).sum(),
            durations.max(),
        )
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in durations
            assert (durations < value).sum() <= (q + 0.002) * n_stops + 1
            assert (durations <= value).sum() >= (q - 0.002) * n_stops - 1


def test_approx_distinct_counts_are_within_relative_error(spark, folder):
    lots = run_reference_sql("kept_lots", folder)
    week_starts = [day - timedelta(days=day.weekday()) for day in lots.day]
    lots_by_period = {("total", None): lots}
    lots_by_period |= {("day", day): rows for day, rows in lots.groupby("day")}
    lots_by_period |= {
        ("week", week_start): rows for week_start, rows in lots.groupby(week_starts)
    }
    result = collect_rows(analytics.approx_distinct_activity(spark, folder))
    assert len(result) == len(lots_by_period)
    for grain, start, n_lots, *estimates in result:
        rows = lots_by_period[grain, start]
        exact_counts = [
            rows.groupby(keys).ngroups
            for keys in (["machine_key"], ["part_key"], ["machine_key", "part_key"])
        ]
        assert n_lots == len(rows)
        assert estimates == pytest.approx(exact_counts, rel=0.03)
