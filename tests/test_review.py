"""Checks of report drafts; the narratives and figures are made up for the tests."""

import pytest

from quoteflow.operators.review import check_drafts
from quoteflow.plans import reports
from tests.warehouse import d, quote_rows, t, valuation_rows, write_warehouse

DAY = d("2024-01-02")


def check(spark, narrative, figures=(1234, 56, -0.25, 15.5)):
    drafts = spark.createDataFrame([(DAY, t("2024-01-02 16:00:00"), narrative)],
                                   "report_date date, generated_at timestamp_ntz, narrative string")
    known = spark.createDataFrame([(DAY, *figures)] if figures else [],
                                  "report_date date, up_count long, down_count long, avg_change double, latest_pe double")
    return check_drafts(drafts, known).first()


@pytest.mark.parametrize("narrative, stated, wrong", [
    ("今日上涨1234只", (1234, None, None, None), []),
    ("上涨股票1235 只", (1235, None, None, None), ["up"]),
    ("上涨1234家，上涨。1234只", (None, None, None, None), []),
    ("下跌约56只", (None, 56, None, None), []),
    ("下跌-56只", (None, -56, None, None), ["down"]),
    ("平均涨跌幅为-0.3%", (None, None, -0.3, None), []),  # exactly half a unit away
    ("平均涨跌幅-0.24%", (None, None, -0.24, None), ["change"]),
    ("平均涨跌幅达到了-0.25%", (None, None, None, None), []),  # too far from its phrase
    ("市盈率均值约16倍", (None, None, None, 16), []),
    ("PE均值: 15.49", (None, None, None, 15.49), ["pe"]),
    ("上涨1只，下跌2只，平均涨跌幅3，PE均值4", (1, 2, 3, 4), ["up", "down", "change", "pe"]),
    (None, (None, None, None, None), []),
])
def test_stated_figures(spark, narrative, stated, wrong):
    row = check(spark, narrative)
    assert (row.stated_up, row.stated_down, row.stated_change, row.stated_pe) == stated
    assert row.wrong_figures == wrong


def test_a_figure_without_a_true_value_is_wrong(spark):
    assert check(spark, "PE均值15.5", (1, 2, None, None)).wrong_figures == ["pe"]
    assert check(spark, "下跌56只", None).wrong_figures == ["down"]


def test_length_leaves_out_white_space(spark):
    assert tuple(check(spark, "字 　\n" * 300))[2:4] == (300, True)
    assert tuple(check(spark, "字" * 501))[2:4] == (501, False)
    assert tuple(check(spark, None))[2:4] == (0, False)


def test_reasons_for_outdated_reports(spark, tmp_dir):
    vendor = ("sh1", "x", "1", None, "1", *[None] * 9)
    quotes = [row for day, landed in (("2024-01-02", None), ("2024-01-03", "2024-01-05 09:00:00"), ("2024-01-04", None))
              for row in quote_rows(day, [vendor], landed=landed)]
    quotes += quote_rows("2024-01-02", [vendor], attempt=2, landed="2024-01-09 00:00:00")  # a second run does not count
    valuation = [row for day, landed in (("2024-01-01", None), ("2024-01-04", "2024-01-06 00:00:00"))
                 for row in valuation_rows(day, [("2024-01-01", "1", "1")], landed=landed)]
    drafts = [(d(f"2024-01-0{day}"), t(at), "m", 0.7, text) for day, at, text in [
        (2, "2024-01-02 16:00:00", "fine"), (3, "2024-01-03 16:00:00", "early"), (3, "2024-01-07 16:00:00", " 　"),
        (4, "2024-01-04 16:00:00", "before valuation"), (5, "2024-01-05 16:00:00", "no data"), (6, "2024-01-06 16:00:00", None)]]
    folder = write_warehouse(spark, tmp_dir, quotes, valuation=valuation, drafts=drafts)
    got = {r.report_date.day: (r.reason, r.quotes_landed_at, r.valuation_landed_at)
           for r in reports.outdated_reports(spark, folder).collect()}
    late = t("2024-01-06 00:00:00")
    assert got == {3: ("late_quotes", t("2024-01-05 09:00:00"), t("2024-01-01 15:31:00")),
                   4: ("late_valuation", t("2024-01-04 15:00:00"), late), 5: ("no_quotes", None, late)}
