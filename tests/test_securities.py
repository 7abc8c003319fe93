"""Weekly bars, risk and sector flows of made-up securities, worked out by hand."""

import pytest

from quoteflow.plans import securities
from tests.warehouse import d, quote_rows, t, write_warehouse


def quote(code, price, change="0", open_=None, high=None, low=None, volume="10", amount="100", ts="15:00:00"):
    return (code, "x", price, None, change, None, None, None, open_ or price, high or price, low or price, volume, amount, ts)


def warehouse(spark, path, days, sectors=()):
    folder = write_warehouse(spark, path, [row for day, quotes in days.items() for row in quote_rows(day, quotes)])
    spark.createDataFrame(list(sectors), "code string, sector string, valid_from date, landed_at timestamp_ntz").write.parquet(
        f"{folder}/security_sectors.parquet")
    return folder


def test_weekly_bars(spark, tmp_dir):
    folder = warehouse(spark, tmp_dir, {
        "2024-01-05": [quote("a", "9")],  # a Friday: the week before
        "2024-01-08": [quote("a", "8.00", open_="0.00", high="8.5", low="7.9")],  # no opening price
        "2024-01-09": [quote("a", "9.9", ts="10:00:00"), quote("a", "8.02", open_="8.00", high="8.1", low="0")],
        "2024-01-10": [quote("a", "-", open_="-", volume="-", amount=None), quote("b", "0.00", volume="-", amount="-")],
        "2024-01-14": [quote("a", "8.01", open_="8.02", low="8.00", volume="5", amount="1.5e+2")],
    })
    got = {(r.code, str(r.week_start)): tuple(r)[2:] for r in securities.weekly_security_bars(spark, folder).collect()}
    assert got == {
        ("a", "2024-01-01"): (9.0, 9.0, 9.0, 9.0, 10.0, 100.0, 1, 0.0),
        # 8.00 to 8.01 is exactly 0.125 percent.
        ("a", "2024-01-08"): (8.0, 8.01, 8.5, 7.9, 25.0, 350.0, 3, 0.13)}


def test_risk_profile(spark, tmp_dir):
    folder = warehouse(spark, tmp_dir, {
        "2024-01-02": [quote("a", "10", "1"), quote("b", "10", "3"), quote("c", "5", "2")],
        "2024-01-03": [quote("a", "12", "2"), quote("b", "9", "-6"), quote("c", "0.00", "0")],
        "2024-01-04": [quote("a", "9", "-3"), quote("b", "11", "5"), quote("c", "4", None)],
    })
    got = {r.code: r for r in securities.security_risk_profile(spark, folder).collect()}
    # The market's changes are 2, -2 and 1; a's are 1, 2 and -3, b's 3, -6 and 5.
    market, a, b = (2 - 1 / 3, -2 - 1 / 3, 1 - 1 / 3), (1, 2, -3), (3 - 2 / 3, -6 - 2 / 3, 5 - 2 / 3)
    variance = sum(x * x for x in market)
    assert got["a"].beta == pytest.approx(sum(x * y for x, y in zip(market, a)) / variance)
    assert got["b"].beta == pytest.approx(sum(x * y for x, y in zip(market, b)) / variance)
    assert got["a"].volatility == pytest.approx(7 ** 0.5)
    assert (got["a"].max_drawdown, got["b"].max_drawdown) == (25.0, 10.0)
    assert tuple(got["c"]) == ("c", 1, None, None, 0.0)


def test_a_sector_change_in_mid_history(spark, tmp_dir):
    folder = warehouse(spark, tmp_dir, {
        "2024-01-02": [quote("a", "10", "1", amount="300"), quote("b", "10", "-1", amount="100"), quote("c", "1", amount="0")],
        "2024-01-03": [quote("a", "10", "2", amount="300"), quote("b", "10", "-2", amount="300"), quote("c", "1", amount="-")],
        "2024-01-05": [quote("c", "1", amount="-")],
        "2024-01-08": [quote("a", "10", "0", amount="5")],
    }, [("a", " banks ", d("2020-01-01"), t("2020-01-01 00:00:00")), ("a", "steel", d("2024-01-03"), t("2024-01-02 00:00:00")),
        ("b", "wrong", d("2021-01-01"), t("2021-01-01 00:00:00")), ("b", "steel", d("2021-01-01"), t("2021-05-01 00:00:00")),
        ("c", "banks", d("2025-01-01"), t("2021-01-01 00:00:00"))])
    got = {(str(r.snapshot_date)[5:], r.sector): tuple(r)[2:] for r in securities.daily_sector_flows(spark, folder).collect()}
    assert got == {
        ("01-02", "banks"): (1, 1, 0, 1.0, 300.0, 75.0, None),
        ("01-02", "steel"): (1, 0, 1, -1.0, 100.0, 25.0, None),
        ("01-02", None): (1, 0, 0, 0.0, 0.0, 0.0, None),
        ("01-03", "steel"): (2, 1, 1, 0.0, 600.0, 100.0, 75.0),
        ("01-03", None): (1, 0, 0, 0.0, 0.0, 0.0, 0.0),
        ("01-05", None): (1, 0, 0, 0.0, 0.0, None, None),
        ("01-08", "steel"): (1, 0, 0, 0.0, 5.0, 100.0, None)}
