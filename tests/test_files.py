"""CSV landings and exports: declared schemas, widths, round trips."""

import os

import pytest
from pyspark.sql.utils import AnalysisException
from quoteflow.sources import csv_landings
from quoteflow.sources.tables import MissingSourceError

HEADER = "代码,名称,价格,涨跌额,涨跌幅,买价,卖价,昨收,开盘,最高,最低,成交量,成交额,时间\n"


def write(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_quote_files_keep_text_and_date(spark, tmp_dir):
    # Made-up quotes; the header starts with a byte-order mark.
    write(f"{tmp_dir}/a_spot", "20240102.csv",
          "﻿" + HEADER + '000001,"平安,银行",11.00,1.00,10.0,,,,,,,1000,11000,15:00:00\n')
    df = csv_landings.read_quote_files(spark, f"{tmp_dir}/a_spot")
    row = df.collect()[0]
    assert row.code == "000001" and row.name == "平安,银行" and row.price == "11.00"
    assert row.snapshot_date.isoformat() == "2024-01-02"


def test_quote_file_of_wrong_width_fails(spark, tmp_dir):
    write(f"{tmp_dir}/a_spot", "20240102.csv",
          HEADER + "sh600001,甲,11.00,1.00,10.0,,,,,,,1000,11000,15:00:00,extra\n")
    with pytest.raises(Exception):
        csv_landings.read_quote_files(spark, f"{tmp_dir}/a_spot").collect()


def test_missing_quotes_fail_and_missing_bars_are_empty(spark, tmp_dir):
    with pytest.raises(MissingSourceError):
        csv_landings.read_quote_files(spark, f"{tmp_dir}/nothing")
    os.makedirs(f"{tmp_dir}/a_hist")
    assert csv_landings.read_bar_files(spark, f"{tmp_dir}/a_hist").count() == 0
    assert csv_landings.read_bar_files(spark, f"{tmp_dir}/absent").count() == 0


def test_bar_files_convert_numbers(spark, tmp_dir):
    write(f"{tmp_dir}/a_hist", "20240102.csv",
          "date,open,close,high,low,volume,amount\n2024-01-02,100, 102,-,NaN,,1.2e+10\n")
    row = csv_landings.read_bar_files(spark, f"{tmp_dir}/a_hist").collect()[0]
    assert (row.open, row.close, row.high, row.low, row.volume, row.amount) == (
        100.0, 102.0, None, None, None, 1.2e10)


def test_unknown_path_is_an_error(spark, tmp_dir):
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{tmp_dir}/none").collect()


def test_views_answer_sql(spark, data_root):
    from quoteflow.sources.tables import register_views, standard_views

    register_views(standard_views(spark, f"{data_root}/sf0.001"))
    n = spark.sql("SELECT count(*) FROM spot_clean").first()[0]
    raw = spark.sql("SELECT count(*) FROM spot WHERE code IS NOT NULL AND price IS NOT NULL").first()[0]
    assert n == raw > 0
    years = spark.sql("SELECT year, count(*) FROM pe_clean GROUP BY year").count()
    assert years > 0


def test_rename_positional_checks_width(spark):
    from quoteflow.operators.clean import rename_positional

    df = spark.createDataFrame([("a", "b")], "x string, y string")
    assert rename_positional(df, ["code", "name"]).columns == ["code", "name"]
    with pytest.raises(ValueError):
        rename_positional(df, ["code", "name", "price"])
