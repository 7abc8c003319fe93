"""Report text, prompts, generation, documents and resumable report jobs."""

import hashlib

import pytest

from quoteflow.operators import report
from quoteflow.plans import reports
from tests.warehouse import (
    DAY1_PE,
    DAY1_QUOTES,
    DAY2_QUOTES,
    quote_rows,
    t,
    valuation_rows,
    write_warehouse,
    d,
)


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    # Quotes for both days, valuation only for day 1; stored drafts are made up.
    path = str(tmp_path_factory.mktemp("wh"))
    drafts = [(d("2024-01-02"), t("2024-01-02 16:00:00"), "m", 0.7, "  "),
              (d("2024-01-02"), t("2024-01-02 17:00:00"), "m", 0.7, None),
              (d("2024-01-03"), t("2024-01-03 16:00:00"), "b", 0.7, "second"),
              (d("2024-01-03"), t("2024-01-03 16:00:00"), "a", 0.7, " first\n")]
    return write_warehouse(spark, path,
                           quote_rows("2024-01-02", DAY1_QUOTES) + quote_rows("2024-01-03", DAY2_QUOTES),
                           None, valuation_rows("2024-01-02", DAY1_PE), drafts)


def test_metrics_use_the_newest_valuation_on_or_before(spark, wh):
    got = {r.report_date.isoformat(): r for r in reports.report_metrics_daily(spark, wh).collect()}
    assert got["2024-01-03"].valuation_date.isoformat() == "2024-01-02"
    assert (got["2024-01-03"].up_count, got["2024-01-03"].down_count) == (1, 1)
    assert got["2024-01-03"].latest_pe == 12.0 and got["2024-01-03"].pe_mean == 14.67


def test_render_boards(spark, wh):
    texts = {r.board: r.text for r in reports.render_leaderboards(spark, wh).collect()}
    assert set(texts) == {"gainers", "losers", "turnover"}
    assert texts["turnover"].splitlines()[0].split() == ["code", "name", "amount_num"]
    assert texts["turnover"].splitlines()[1].split() == ["sz000002", "乙地产", "22220.00"]
    assert texts["gainers"].splitlines()[1].split()[0] == "sz000002"


def test_digest_has_every_section(spark, wh):
    row = reports.stats_digest(spark, wh).collect()[0]
    assert row.report_date.isoformat() == "2024-01-03"
    text = row.stats
    for part in ("今日A股市场概况（2024-01-03）：", "上涨", "下跌", "平盘", "全市场平均涨跌幅",
                 "-1.00%", "当前PE均值", "历史最高", "历史最低", "历史均值", "涨幅前10:",
                 "跌幅前10:", "成交额前10:"):
        assert part in text
    daily = {r.report_date.isoformat(): r.stats for r in reports.stats_digest_daily(spark, wh).collect()}
    assert daily["2024-01-03"] == text


def test_missing_figures_show_na(spark, tmp_dir):
    path = write_warehouse(spark, tmp_dir, quote_rows("2024-01-02", DAY1_QUOTES), None,
                           valuation_rows("2024-01-05", DAY1_PE))
    text = reports.stats_digest(spark, path).collect()[0].stats
    assert "当前PE均值: n/a" in text


def test_prompts_and_generation(spark, wh):
    prompts = reports.build_report_prompts(spark, wh)
    row = prompts.where("report_date = '2024-01-03'").collect()[0]
    assert [m.role for m in row.messages] == ["system", "user"]
    digest = reports.stats_digest(spark, wh).collect()[0].stats
    assert digest in row.messages[1].content
    out = report.generate(prompts, report.digest_hash_generator, model="hash").collect()
    expected = {r.report_date: hashlib.md5(r.messages[1].content.encode()).hexdigest()
                for r in prompts.collect()}
    assert {r.report_date: r.narrative for r in out} == expected
    assert {r.temperature for r in out} == {0.7}


def test_documents_from_drafts(spark, wh, tmp_dir):
    docs = {(r.report_date.isoformat(), r.document) for r in reports.report_document(spark, wh).collect()}
    assert ("2024-01-02", None) in docs
    assert ("2024-01-02", "# A股市场日报 (2024-01-02)\n\n  ") in docs
    published = reports.write_report_documents(spark, wh, tmp_dir).collect()
    assert [(r.report_date.isoformat(), r.document) for r in published] == [
        ("2024-01-03", "# A股市场日报 (2024-01-03)\n\n first\n")]


def test_pending_and_backfill_resume(spark, wh, tmp_dir):
    assert [r.report_date.isoformat() for r in reports.pending_report_dates(spark, wh).collect()] == ["2024-01-02"]
    out = reports.report_backfill(spark, wh, out_dir=tmp_dir).collect()
    assert [r.report_date.isoformat() for r in out] == ["2024-01-02"]
    assert out[0].document.startswith("# A股市场日报 (2024-01-02)\n\n今日A股市场概况（2024-01-02）")
    again = reports.report_backfill(spark, wh, out_dir=tmp_dir).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in out]


class CountingGenerator:
    """Generator factory that records every call in a file (local runs only)."""

    def __init__(self, path):
        self.path = path

    def __call__(self):
        path = self.path

        def fn(messages, temperature, max_tokens):
            with open(path, "a", encoding="utf-8") as f:
                f.write("call\n")
            return "made-up narrative"

        return fn


def test_generation_runs_once_per_date(spark, wh, tmp_dir):
    calls = f"{tmp_dir}/calls.txt"
    out = reports.daily_report_job(spark, wh, CountingGenerator(calls), out_dir=f"{tmp_dir}/docs")
    assert out.count() == 2
    with open(calls, encoding="utf-8") as f:
        assert len(f.readlines()) == 2


def test_metrics_by_market(spark, tmp_path):
    # A second market with an undated row; quotes start a day before any valuation.
    other = [("2023-06-30", "1", "30"), ("2024-01-02", "1", "40"), ("bad", "1", "50")]
    path = write_warehouse(
        spark, str(tmp_path),
        quote_rows("2024-01-01", DAY1_QUOTES) + quote_rows("2024-01-02", DAY1_QUOTES)
        + quote_rows("2024-01-03", DAY2_QUOTES),
        None, valuation_rows("2024-01-02", DAY1_PE) + valuation_rows("2024-01-02", other, "sz"))
    got = {(r.report_date.isoformat(), r.market): r
           for r in reports.report_metrics_by_market(spark, path).collect()}
    assert set(got) == {("2024-01-01", None), ("2024-01-02", "all_a"), ("2024-01-02", "sz"),
                        ("2024-01-03", "all_a"), ("2024-01-03", "sz")}
    assert got[("2024-01-01", None)].valuation_date is None
    sz = got[("2024-01-03", "sz")]
    assert sz.valuation_date.isoformat() == "2024-01-02"
    assert (sz.latest_pe, sz.pe_max, sz.pe_min, sz.pe_mean) == (40.0, 50.0, 30.0, 40.0)
    daily = {r.report_date.isoformat(): r for r in reports.report_metrics_daily(spark, path).collect()}
    for day in ("2024-01-02", "2024-01-03"):
        a, b = got[(day, "all_a")], daily[day]
        assert (a.latest_pe, a.pe_max, a.pe_min, a.pe_mean) == (b.latest_pe, b.pe_max, b.pe_min, b.pe_mean)
