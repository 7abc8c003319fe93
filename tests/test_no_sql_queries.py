"""Queries without DuckDB SQL, checked against exact or brute-force forms."""

from pyspark.sql import functions as F

from quoteflow.plans import daily, quotes, reports
from tests.test_reports import CountingGenerator
from tests.warehouse import (
    DAY1_PE,
    DAY1_QUOTES,
    DAY2_QUOTES,
    bar_rows,
    DAY1_BARS,
    quote_rows,
    valuation_rows,
    write_warehouse,
)


def test_distinct_code_estimate_within_five_percent(spark, data_root):
    for scale in ("odd", "sf0.001"):
        data = f"{data_root}/{scale}"
        est = {r.snapshot_date: r for r in quotes.approx_table_profile(spark, data).collect()}
        landed = quotes.landed_quotes(spark, data)
        exact = landed.groupBy("snapshot_date").agg(
            F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("code").isNull(), 1)).alias("nulls"),
            F.countDistinct("code").alias("codes")).collect()
        assert len(exact) == len(est)
        for r in exact:
            e = est[r.snapshot_date]
            assert (e.n_rows, e.n_null_code) == (r.n, r.nulls)
            assert abs(e.distinct_codes_est - r.codes) <= 0.05 * r.codes


def test_board_text_lists_the_board_rows(spark, data_root):
    data = f"{data_root}/odd"
    texts = {r.board: r.text for r in reports.render_leaderboards(spark, data).collect()}
    boards = quotes.report_leaderboards(spark, data)
    for board, text in texts.items():
        rows = boards.where(F.col("board") == board).orderBy("rank").collect()
        lines = text.split("\n")[1:]
        assert len(lines) == len(rows)
        for line, row in zip(lines, rows):
            assert line.startswith(f"{row.code} {row.name if row.name is not None else 'n/a'} ")


def test_end_to_end_run_resumes_without_regenerating(spark, tmp_dir):
    # Made-up fetches for two days; no stored drafts.
    src = write_warehouse(
        spark, f"{tmp_dir}/src",
        quote_rows("2024-01-02", DAY1_QUOTES) + quote_rows("2024-01-03", DAY2_QUOTES),
        bar_rows("2024-01-02", DAY1_BARS), valuation_rows("2024-01-02", DAY1_PE))
    calls = f"{tmp_dir}/calls.txt"
    work = f"{tmp_dir}/work"
    first = daily.daily_run_end_to_end(spark, src, work, CountingGenerator(calls)).collect()
    assert [r.report_date.isoformat() for r in first] == ["2024-01-03"]
    assert first[0].document.startswith("# A股市场日报 (2024-01-03)\n\nmade-up narrative")
    again = daily.daily_run_end_to_end(spark, src, work, CountingGenerator(calls)).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in first]
    with open(calls, encoding="utf-8") as f:
        assert len(f.readlines()) == 1
    assert spark.read.parquet(f"{work}/warehouse/spot_quotes").count() == len(DAY1_QUOTES) + len(DAY2_QUOTES)


def test_end_to_end_run_without_stored_drafts(spark, tmp_dir):
    import shutil

    src = write_warehouse(spark, f"{tmp_dir}/src", quote_rows("2024-01-02", DAY1_QUOTES), None,
                          valuation_rows("2024-01-02", DAY1_PE))
    shutil.rmtree(f"{tmp_dir}/src/report_drafts.parquet")
    out = daily.daily_run_end_to_end(spark, src, f"{tmp_dir}/work").collect()
    assert [r.report_date.isoformat() for r in out] == ["2024-01-02"]
    assert "今日A股市场概况（2024-01-02）" in out[0].document
