"""Histories and landed tables over several merges, exports with unusual text.

All codes, names and figures are made up for the tests.
"""

import pytest

from quoteflow.plans import ingest, quotes
from tests.warehouse import (
    DAY1_BARS, DAY1_QUOTES, bar_rows, quote_rows, valuation_rows, write_warehouse)

FIRST = bar_rows("2024-01-02", [("2023-12-29", "1", "2", "3", "1", "5", "6"),
                                ("2024-01-02", "800", "801", "802", "799", "10", "8005")])
SECOND = bar_rows("2024-01-02", [("2022-12-30", "7", "7", "7", "7", "7", "7"),
                                 ("2024-01-02", "800", "999", "999", "799", "10", "8005")],
                  attempt=2, landed="2024-01-02 20:00:00")
NEXT_DAY = bar_rows("2024-01-03", [("2024-01-02", "800", "805", "806", "799", "11", "8100")])


def closes(df):
    return sorted((str(r.bar_date), r.close) for r in df.collect())


@pytest.mark.parametrize("order, expected", [
    ((FIRST, SECOND), [("2023-12-29", 2.0), ("2024-01-02", 801.0)]),
    ((SECOND, FIRST), [("2023-12-29", 2.0), ("2024-01-02", 801.0)]),
    ((SECOND, NEXT_DAY, FIRST, FIRST), [("2023-12-29", 2.0), ("2024-01-02", 805.0)]),
])
def test_first_run_counts_in_any_order_of_merges(spark, tmp_dir, order, expected):
    for i, bars in enumerate(order):
        data = write_warehouse(spark, f"{tmp_dir}/{i}", bars=bars)
        out = ingest.upsert_index_bar_history(spark, data, f"{tmp_dir}/history")
    assert closes(out) == expected


def test_valuation_keeps_the_first_run(spark, tmp_dir):
    first = valuation_rows("2024-01-02", [("2024-01-02", "2960", "12")])
    later = valuation_rows("2024-01-02", [("2024-01-02", "2960", "99")], attempt=2,
                           landed="2024-01-02 21:00:00")
    for i, rows in enumerate((first, later)):
        data = write_warehouse(spark, f"{tmp_dir}/{i}", valuation=rows)
        out = ingest.upsert_valuation_history(spark, data, f"{tmp_dir}/history")
    assert [r.avg_pe for r in out.collect()] == [12.0]


def test_landed_symbols_stay_text_and_empty_tables_land(spark, tmp_dir):
    data = write_warehouse(spark, f"{tmp_dir}/a", bars=bar_rows("2024-01-02", DAY1_BARS, symbol="000905"))
    for _ in range(2):
        landed = ingest.land_index_bars(spark, data, f"{tmp_dir}/bars")
        assert [r.symbol for r in landed.collect()] == ["000905"] * 3
    assert ingest.land_quote_snapshots(spark, data, f"{tmp_dir}/quotes").count() == 0
    assert ingest.upsert_valuation_history(spark, data, f"{tmp_dir}/history").count() == 0


def test_quarantined_rows_have_their_own_table(spark, tmp_dir):
    data = write_warehouse(spark, f"{tmp_dir}/a", quotes=quote_rows("2024-01-02", DAY1_QUOTES))
    out = quotes.quarantine_bad_quotes(spark, data, f"{tmp_dir}/bad")
    assert out.count() == spark.read.parquet(f"{tmp_dir}/bad").count() == 4
