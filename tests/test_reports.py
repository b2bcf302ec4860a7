"""Report datasets without a DuckDB statement: checked against exact or brute-force versions."""

import pytest

from terrace.plans import runs


@pytest.mark.parametrize("dataset", ("sf0.01", "odd"))
def test_approximate_counters_within_five_percent(spark, data_root, dataset):
    src = f"{data_root}/{dataset}"
    exact = {r.metric: r.value for r in runs.headline_counters(spark, src).collect()}
    approx = {r.metric: r.value for r in runs.approx_headline_counters(spark, src).collect()}
    assert set(exact) == set(approx) == {"tickers", "companies", "countries"}
    for metric, value in exact.items():
        assert abs(approx[metric] - value) <= 0.05 * value, metric
        assert approx[metric] == int(approx[metric])


def test_dashboard_refresh_writes_every_panel(spark, small_dir):
    out = {(r.page, r.dataset): r.row_count for r in runs.dashboard_refresh(spark, small_dir).collect()}
    assert len(out) == 20
    assert out[("all", "headline_counters")] == 3
    assert out[("stocks", "price_history")] > 0 and out[("stocks", "moving_average_series")] > 0
