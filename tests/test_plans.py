"""Physical plan shape: pushed filters, pruned columns, few shuffles, no Python in the hot path."""

from terrace.plans import gold as G
from terrace.plans import runs
from terrace.sources import storage as st


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_quotes_plan(spark, sf_dir):
    plan = plan_text(runs.silver_quotes_frame(spark, sf_dir))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "WindowGroupLimit" in plan  # copies of a key are dropped before the shuffle
    assert "PushedFilters: [IsNotNull(volume), GreaterThan(volume,0)]" in plan


def test_moving_averages_over_stored_silver_shuffle_once(spark, sf_dir, tmp_path):
    path = str(tmp_path / "silver")
    st.write_table(runs.silver_quotes_frame(spark, sf_dir), path)
    plan = plan_text(G.quotes_moving_avg(st.read_table(spark, path)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "feed" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_risk_profile_aggregates_map_side(spark, sf_dir):
    plan = plan_text(G.portfolio_risk_profile(runs.silver_quotes_frame(spark, sf_dir)))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_full_refresh_gold_reads_bucketed_silver_without_shuffle(spark, sf_dir, tmp_path):
    from terrace.plans import refresh

    root = str(tmp_path / "wh")
    inventory = {r.table_name: r.row_count for r in refresh.full_refresh(spark, refresh.Sources.read(spark, sf_dir), root).collect()}
    assert inventory["stocks_clean"] == runs.silver_quotes_frame(spark, sf_dir).count()
    silver = spark.table("silver.stocks_clean")
    assert "Exchange" not in plan_text(G.quotes_moving_avg(silver))
    assert "Exchange" not in plan_text(G.portfolio_risk_profile(silver))
