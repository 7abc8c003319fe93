"""Properties over the test tables: invariants, per-date equals single-date,
independence from partitioning, and plan shapes that matter at scale."""

import pytest
from pyspark.sql import functions as F

from quoteflow.operators import clean, landing, metrics, rankings
from quoteflow.plans import index, quotes, reports, valuation
from quoteflow.sources.tables import read_quotes


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_breadth_sums_to_rows_with_change(spark, odd):
    up, down, flat = quotes.market_breadth(spark, odd).collect()[0]
    assert up + down + flat == quotes.quotes_with_change(spark, odd).count()
    daily = quotes.daily_market_summary(spark, odd)
    usable = clean.with_change(quotes.daily_clean_quotes(spark, odd)).count()
    total = daily.agg(F.sum(F.col("up_count") + F.col("down_count") + F.col("flat_count"))).first()[0]
    assert total == usable


def test_pe_range_is_ordered(spark, odd):
    for r in valuation.pe_history_range_by_market(spark, odd).collect():
        assert r.pe_min <= r.pe_mean <= r.pe_max


def test_top10_is_a_prefix_of_top50(spark, odd):
    ten = [tuple(r) for r in quotes.top_gainers(spark, odd, 10).orderBy("rank").collect()]
    fifty = [tuple(r) for r in quotes.top_gainers(spark, odd, 50).orderBy("rank").collect()]
    assert ten == fifty[:len(ten)]


def test_each_date_equals_the_single_date_run(spark, data_root):
    data = f"{data_root}/sf0.001"
    daily = {r.snapshot_date: (r.up_count, r.down_count, r.flat_count, r.avg_change)
             for r in quotes.daily_market_summary(spark, data).collect()}
    tops = quotes.daily_top_gainers(spark, data)
    for day in sorted(daily)[-3:]:
        snap = clean.with_change(quotes.clean_quotes(spark, data, as_of=day))
        single = metrics.market_summary(snap).collect()[0]
        assert tuple(single) == daily[day]
        one = rankings.top_gainers(quotes.clean_quotes(spark, data, as_of=day), 10)
        assert sorted(map(tuple, one.collect())) == sorted(
            tuple(r)[1:] for r in tops.where(F.col("snapshot_date") == day).collect())


def test_results_do_not_depend_on_partitioning(spark, odd):
    spot = read_quotes(spark, odd)
    base = clean.with_change(clean.clean_quotes(landing.landed(spot)))
    shuffled = clean.with_change(clean.clean_quotes(landing.landed(spot.repartition(7))))
    a = metrics.market_summary(base, ["snapshot_date"]).collect()
    b = metrics.market_summary(shuffled, ["snapshot_date"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_snapshot_filters_the_scan(spark, odd):
    plan = _plan(quotes.top_gainers(spark, odd))
    assert "TakeOrderedAndProject" in plan
    assert "subquery" in plan.lower()


def test_daily_top_k_limits_before_the_shuffle(spark, odd):
    plan = _plan(quotes.daily_top_gainers(spark, odd))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_landed_rows_use_a_broadcast_semi_join(spark, odd):
    plan = _plan(quotes.daily_market_summary(spark, odd))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_only_generation_runs_python(spark, odd):
    for df in (reports.stats_digest_daily(spark, odd), index.index_range_stats_daily(spark, odd),
               quotes.closing_cross_section(spark, odd)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_results_do_not_depend_on_ansi_mode(spark, odd):
    before = spark.conf.get("spark.sql.ansi.enabled")
    results = {}
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results[mode] = [
                sorted(map(tuple, quotes.daily_market_summary(spark, odd).collect()), key=repr),
                sorted(map(tuple, index.index_bar_change_pct(spark, odd).collect()), key=repr),
                sorted(map(tuple, valuation.pe_history_range_by_market(spark, odd).collect()), key=repr),
            ]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results["true"] == results["false"]


def test_landed_warehouse_prunes_to_the_newest_partition(spark, data_root, tmp_dir):
    from quoteflow.plans import ingest

    warehouse = ingest.land_all(spark, f"{data_root}/sf0.001", f"{tmp_dir}/wh")
    df = quotes.top_gainers(spark, warehouse)
    df.collect()
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "Scan parquet" in line and "spot_quotes" in line]
    pruned = [line for line in scans if "PartitionFilters: [isnotnull(snapshot_date" in line]
    assert pruned, scans


def test_per_key_reductions_combine_before_the_shuffle(spark, odd):
    for df in (quotes.closing_cross_section(spark, odd), index.bar_history(spark, odd),
               quotes.daily_market_summary(spark, odd)):
        plan = _plan(df)
        first_exchange = plan.find("Exchange hashpartitioning")
        assert first_exchange >= 0
        below = plan[first_exchange:]
        assert "partial_" in below, plan
