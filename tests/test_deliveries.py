"""Checks of what a delivery really holds, and sizes at both ends."""

import pytest

from terrace.functions import columns as C
from terrace.plans import runs
from terrace.sources import storage as st


def test_schema_check_sees_the_delivered_columns(spark, tmp_path):
    # made up for the test: no open, volume as text, and a column nobody expects
    rows = [("2024-01-02", "AAA", 2.0, 1.0, 1.5, "12", 7), ("2024-02-30", "AAA", 2.0, 1.0, 1.5, "many", 7)]
    frame = spark.createDataFrame(rows, "date string, ticker string, high double, low double, close double, volume string, extra int")
    frame.write.parquet(f"{tmp_path}/quotes.parquet")
    found = {r.column_name: (r.status, r.bad_values) for r in runs.schema_check(spark, str(tmp_path)).collect()}
    assert found["open"] == ("missing", None)
    assert found["extra"] == ("unexpected", None)
    assert found["volume"] == ("mistyped", 1)
    assert found["date"] == ("mistyped", 1)
    assert found["close"] == ("ok", 0)


def test_count_ratio_of_very_many_rows(spark):
    frame = spark.createDataFrame([(2 * 10**12, 3 * 10**12)], "a long, b long")
    assert frame.select(C.count_ratio_pct("a", "b", 2)).head()[0] == 66.67


@pytest.mark.parametrize("n", [0, 1, 5])
def test_clustered_write_of_few_rows(spark, tmp_path, n):
    frame = spark.createDataFrame([(f"T{i}", i) for i in range(n)], "ticker string, day int")
    st.zorder_write(frame, f"{tmp_path}/t{n}", ["ticker", "day"], n_files=2)
    stored = spark.read.schema(frame.schema).parquet(f"{tmp_path}/t{n}")
    assert sorted(stored.collect()) == sorted(frame.collect())


def test_counters_read_quote_lines_without_a_window(spark, sf_dir):
    for job in (runs.headline_counters, runs.freshness, runs.reconcile_counts):
        plan = job(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "windowspecdefinition(date" not in plan
