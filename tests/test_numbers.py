"""The number rule, sums that may not lose a value, and figures on a half-way point."""

import pytest

from quoteflow.functions.numeric import exact_mean, to_number
from quoteflow.operators.metrics import pe_by_year, pe_figures
from quoteflow.operators.report import newest_usable_drafts, report_document


def test_only_plain_numbers_count(spark):
    texts = [" 1.5 ", "-2", "+.5", "3.", "1.2e+10", "5d", "1f", "Infinity", "\t3", "NaN", "--", "", "0x1", "1e999", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.v for r in df.select("i", to_number("t").alias("v")).orderBy("i").collect()]
    assert got == [1.5, -2.0, 0.5, 3.0, 1.2e10] + [None] * 10


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_a_value_too_large_to_sum_is_an_error(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(10.0,), (1e17,)], "v double")
        with pytest.raises(Exception, match="too large to sum"):
            df.agg(exact_mean("v")).collect()
        assert df.where("v < 11").agg(exact_mean("v")).first()[0] == 10.0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_half_way_means_round_alike(spark):
    pe = spark.createDataFrame([(2024, v) for v in [10.11] + [10.08] * 5], "year int, avg_pe double")
    row = pe_figures(pe_by_year(pe)).first()
    assert (row.latest_pe, row.pe_max, row.pe_min, row.pe_mean) == (10.09,) * 4
