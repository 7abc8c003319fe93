"""Hand-sized cases: two quote, bar and valuation landings with known answers."""

import pytest

from quoteflow.plans import index, ingest, quotes, valuation
from tests.warehouse import two_day_warehouse


@pytest.fixture(scope="module")
def both_days(spark, tmp_path_factory):
    return two_day_warehouse(spark, str(tmp_path_factory.mktemp("both")))


@pytest.fixture(scope="module")
def day1(spark, tmp_path_factory):
    return two_day_warehouse(spark, str(tmp_path_factory.mktemp("day1")), days=("2024-01-02",))


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return tuple(rows[0])


def codes(df):
    return [r.code for r in df.orderBy("rank").collect()]


def test_counts(spark, day1, both_days):
    prof = {r.dataset: r.n_rows for r in ingest.table_profile(spark, day1).collect()}
    assert (prof["spot"], prof["spot_clean"]) == (8, 6)
    prof = {r.dataset: r.n_rows for r in ingest.table_profile(spark, both_days).collect()}
    assert (prof["spot"], prof["spot_clean"]) == (10, 8)
    assert quotes.clean_quotes(spark, day1).count() == 6


def test_breadth_and_mean(spark, day1, both_days):
    assert one(quotes.market_breadth(spark, day1)) == (2, 2, 1)
    assert one(quotes.mean_change(spark, day1)) == (2.5,)
    assert one(quotes.market_breadth(spark, both_days)) == (1, 1, 0)
    assert one(quotes.mean_change(spark, both_days)) == (-1.0,)
    assert one(quotes.pooled_market_breadth(spark, both_days)) == (3, 3, 1, 1.5)


def test_rankings_day1(spark, day1):
    assert codes(quotes.top_gainers(spark, day1, k=2)) == ["sh600001", "sz000002"]
    assert codes(quotes.top_losers(spark, day1, k=2)) == ["bj830005", "sz300004"]
    assert codes(quotes.top_turnover(spark, day1, k=2)) == ["bj830005", "sz000002"]
    boards = quotes.report_leaderboards(spark, day1, k=2)
    got = {b: [r.code for r in boards.where(boards.board == b).orderBy("rank").collect()]
           for b in ("gainers", "losers", "turnover")}
    assert got == {"gainers": ["sh600001", "sz000002"], "losers": ["sz300004", "sh600008"],
                   "turnover": ["sz000002", "sz300004"]}


def test_rankings_day2_and_pooled(spark, both_days):
    assert codes(quotes.top_gainers(spark, both_days, k=2)) == ["sz000002", "sh600001"]
    assert codes(quotes.top_losers(spark, both_days, k=2)) == ["sh600001", "sz000002"]
    assert codes(quotes.pooled_top_gainers(spark, both_days, k=2)) == ["sh600001", "sz000002"]
    daily = quotes.daily_report_leaderboards(spark, both_days, k=2)
    pooled_turnover = [r.value for r in daily.where("board = 'turnover'").collect()]
    assert sorted(pooled_turnover, reverse=True)[:2] == [44000.0, 22220.0]


def test_price_dash_survives_cleaning_as_null(spark, day1):
    row = quotes.clean_quotes(spark, day1).where("code = 'sh600008'").collect()[0]
    assert row.price is None and row.change_pct == -2.5


def test_bars(spark, day1, both_days):
    changes = [r.change_pct for r in index.index_bar_change_pct(spark, day1).orderBy("date").collect()]
    assert changes == [2.0, None, 0.13]
    assert one(index.index_range_stats(spark, day1)) == (101.0, 801.0, 1.07)
    assert one(index.index_range_stats(spark, both_days)) == (101.0, 801.0, -0.29)
    assert one(index.pooled_index_range_stats(spark, both_days)) == (101.0, 801.0, 0.25)


def test_valuation(spark, day1, both_days):
    def yearly(df):
        return {r.year: r.avg_pe_val for r in df.collect()}

    assert yearly(valuation.pe_by_year(spark, day1)) == {2022: 12.0, 2023: 20.0, 2024: 12.0}
    assert yearly(valuation.pe_by_year(spark, both_days)) == {2022: 12.0, 2023: 20.0, 2024: 15.0}
    assert yearly(valuation.pooled_pe_by_year(spark, both_days)) == {2022: 12.0, 2023: 20.0, 2024: 14.0}
    assert one(valuation.latest_pe(spark, day1)) == (12.0,)
    assert one(valuation.latest_pe(spark, both_days)) == (15.0,)
    assert one(valuation.pe_history_range(spark, day1)) == (20.0, 12.0, 14.67)
    assert one(valuation.pe_history_range(spark, both_days)) == (20.0, 12.0, 15.67)


def test_first_years_cut_keeps_the_earliest(spark, both_days):
    got = [r.year for r in valuation.pe_first_years(spark, both_days, n=2).orderBy("rank").collect()]
    assert got == [2022, 2023]


def test_as_of_selects_an_earlier_snapshot(spark, both_days):
    rows = quotes.latest_quote_snapshot(spark, both_days, as_of="2024-01-02").collect()
    assert len(rows) == 8 and {r.snapshot_date.isoformat() for r in rows} == {"2024-01-02"}
    assert quotes.latest_quote_snapshot(spark, both_days, as_of="2023-12-31").count() == 0


def test_as_of_reaches_every_latest_job(spark, both_days):
    day1 = "2024-01-02"
    assert one(quotes.market_breadth(spark, both_days, as_of=day1)) == (2, 2, 1)
    assert one(quotes.mean_change(spark, both_days, as_of=day1)) == (2.5,)
    assert codes(quotes.top_losers(spark, both_days, k=2, as_of=day1)) == ["bj830005", "sz300004"]
    assert one(valuation.pe_history_range(spark, both_days, as_of=day1)) == (20.0, 12.0, 14.67)
    assert one(index.index_range_stats(spark, both_days, as_of=day1)) == (101.0, 801.0, 1.07)
