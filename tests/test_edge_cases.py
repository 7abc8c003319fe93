"""Edge cases of cleaning, valuation years, trailing windows and number text."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteflow.functions.dates import year_prefix
from quoteflow.functions.numeric import exact_mean_rounded, to_number
from quoteflow.functions.text import format_value
from quoteflow.plans import index, quotes, valuation
from tests.warehouse import bar_rows, valuation_rows, write_warehouse


def test_empty_quote_table_gives_zero_counts(spark, tmp_dir):
    path = write_warehouse(spark, tmp_dir, [], None, [])
    assert tuple(quotes.market_breadth(spark, path).collect()[0]) == (0, 0, 0)
    assert tuple(quotes.mean_change(spark, path).collect()[0]) == (None,)
    assert quotes.top_gainers(spark, path).count() == 0
    assert quotes.daily_market_summary(spark, path).count() == 0


def test_first_thirty_years_and_latest_year(spark, tmp_dir):
    rows = [(f"{y}-06-30", "3000", str(10 + y % 7)) for y in range(1993, 2025)]
    path = write_warehouse(spark, tmp_dir, [], None, valuation_rows("2024-07-01", rows))
    years = [r.year for r in valuation.pe_first_years(spark, path).orderBy("rank").collect()]
    assert years[0] == 1993 and years[-1] == 2022 and len(years) == 30
    assert valuation.latest_pe(spark, path).collect()[0].latest_pe == float(10 + 2024 % 7)


def test_latest_year_with_only_null_pe(spark, tmp_dir):
    rows = [("2023-06-30", "3000", "12"), ("2024-01-31", "3000", None), ("2024-02-29", "3000", "-")]
    path = write_warehouse(spark, tmp_dir, [], None, valuation_rows("2024-03-01", rows))
    assert valuation.latest_pe(spark, path).collect()[0].latest_pe is None
    assert tuple(valuation.pe_history_range(spark, path).collect()[0]) == (12.0, 12.0, 12.0)


def test_year_is_a_text_prefix(spark):
    df = spark.createDataFrame([("20200301",), ("2020/03/01",), ("n/a",), (None,)], "date string")
    assert [r.y for r in df.select(year_prefix("date").alias("y")).collect()] == [2020, 2020, None, None]


def test_trailing_year_across_a_leap_day(spark, tmp_dir):
    bars = [("2023-03-01", "1", "1", "1", "1", "1", "1"), ("2023-03-02", "1", "2", "2", "1", "1", "1"),
            ("20230303", "1", "2", "2", "1", "1", "1"), ("2024-03-01", "1", "3", "3", "1", "1", "1"),
            ("2024-03-04", "1", "4", "4", "1", "1", "1")]
    landings = bar_rows("2024-03-01", bars[:4]) + bar_rows("2024-03-04", bars)
    path = write_warehouse(spark, tmp_dir, [], landings, [])
    got = [r.date.isoformat() for r in
           index.trailing_index_history(spark, path, as_of="2024-03-01").orderBy("date").collect()]
    assert got == ["2023-03-02", "2024-03-01"]
    newest = [r.date.isoformat() for r in index.trailing_index_history(spark, path).collect()]
    assert sorted(newest) == ["2024-03-01", "2024-03-04"]


def test_number_text(spark):
    df = spark.createDataFrame([(12345678901.0,), (None,), (0.125,)], "v double")
    assert [r.t for r in df.select(format_value("v").alias("t")).collect()] == [
        "12345678901.00", "n/a", "0.13"]


NUMBERS = st.one_of(
    st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False).map(str),
    st.sampled_from(["-", "--", "NaN", "", " 3.5", "1.2e+3 ", None, "abc"]),
)


def python_number(text):
    if text is None:
        return None
    try:
        v = float(text.strip(" "))
    except ValueError:
        return None
    return None if v != v else v


@settings(max_examples=15, deadline=None)
@given(st.lists(NUMBERS, min_size=0, max_size=12))
def test_number_rule_and_exact_mean(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string").select(to_number("x").alias("v"))
    got = [r.v for r in df.collect()]
    assert got == [python_number(v) for v in values]
    nums = [Fraction(str(v)) for v in got if v is not None]
    mean = df.agg(exact_mean_rounded("v").alias("m")).collect()[0].m
    if not nums:
        assert mean is None
    else:
        exact = sum(nums) / len(nums)
        expected = Decimal(exact.numerator) / Decimal(exact.denominator)
        assert mean == float(expected.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                          st.one_of(st.none(), st.integers(-3, 3).map(float))), max_size=15),
       st.integers(1, 5))
def test_top_k_matches_brute_force(spark, rows, k):
    from quoteflow.operators.rankings import top_gainers

    df = spark.createDataFrame([(c, "n", v) for c, v in rows], "code string, name string, change_pct double")
    got = [(r.code, r.change_pct) for r in top_gainers(df, k).orderBy("rank").collect()]
    key = [(v is None, -(v or 0.0), c is not None, c or "") for c, v in rows]
    expected = [(rows[i][0], rows[i][1]) for i in sorted(range(len(rows)), key=lambda i: key[i])][:k]
    assert got == expected
    assert df.where(F.col("code").isNull()).count() == sum(1 for c, _ in rows if c is None)


DAYS = st.dates(min_value=dt.date(2019, 12, 1),
                max_value=dt.date(2023, 2, 1))


@settings(max_examples=10, deadline=None)
@given(st.lists(DAYS, min_size=1, max_size=12), st.lists(DAYS, max_size=8))
def test_asof_dates_match_brute_force(spark, left, right):
    from quoteflow.operators.joins import asof_dates

    ldf = spark.createDataFrame([(d,) for d in left], "d date")
    rdf = spark.createDataFrame([(d,) for d in right], "r date")
    got = {r.d: r.m for r in asof_dates(ldf, "d", rdf, "r", "m").collect()}
    expected = {d: max((r for r in right if r <= d), default=None) for d in left}
    assert got == expected


def test_empty_boards_still_render(spark, tmp_dir):
    from quoteflow.plans import reports
    from tests.warehouse import quote_rows

    # Made-up quotes without a change figure.
    rows = [("sh600001", "甲", "1.00", None, None, None, None, None, None, None, None, "1", "10", "15:00:00")]
    path = write_warehouse(spark, tmp_dir, quote_rows("2024-01-02", rows), None, [])
    texts = {r.board: r.text for r in reports.render_leaderboards(spark, path).collect()}
    assert texts == {"gainers": "code name change_pct", "losers": "code name change_pct",
                     "turnover": "code name amount_num"}


def test_drawdown_carries_the_peak_across_years(spark):
    import datetime as dt

    from quoteflow.operators import history

    day = dt.date.fromisoformat
    bars = [("a", day("2022-12-29"), 100.0), ("a", day("2022-12-30"), None),
            ("a", day("2023-01-03"), 80.0), ("a", day("2023-06-30"), 120.0),
            ("a", day("2024-01-02"), 90.0), ("b", day("2023-01-03"), 0.0),
            ("b", day("2023-01-04"), None), ("b", day("2024-01-02"), 5.0),
            ("c", day("2023-01-03"), None)]
    got = {(r.symbol, r.bar_date): (r.peak_close, r.drawdown_pct) for r in history.drawdowns(
        spark.createDataFrame(bars, "symbol string, bar_date date, close double")).collect()}
    # Brute force: the greatest close on or before each bar date.
    for symbol, date, close in bars:
        seen = [c for s, d, c in bars if s == symbol and d <= date and c is not None]
        peak = max(seen) if seen else None
        want = None if close is None or not peak else round((close - peak) / peak * 100, 2)
        assert got[(symbol, date)] == (peak, want), (symbol, date)
    assert got[("a", day("2024-01-02"))] == (120.0, -25.0)


def test_change_bands_edges(spark):
    from quoteflow.operators import metrics

    changes = [1.0, 1.0000001, -7.0, 7.5, 0.0, -0.0, None, -0.5, 3.0]
    df = spark.createDataFrame([(c,) for c in changes], "change_pct double")
    got = {(r.direction, r.band_low, r.band_high): r.quote_count
           for r in metrics.change_bands(df).collect()}
    assert got == {("up", 0.0, 1.0): 1, ("up", 1.0, 3.0): 2, ("down", 5.0, 7.0): 1,
                   ("up", 7.0, None): 1, ("flat", 0.0, 0.0): 2, ("down", 0.0, 1.0): 1}
