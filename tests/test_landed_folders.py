"""Jobs on landed tables open only the dates they need.

Files of all other dates are replaced by text that is no Parquet, made up for
the test, so that reading any of them fails.
"""

import glob
import os

import pytest

from quoteflow.plans import index, ingest, quotes, reports, valuation
from quoteflow.sources.paths import has_partition
from tests.warehouse import d, two_day_warehouse


@pytest.fixture
def warehouse(spark, tmp_dir):
    source = two_day_warehouse(spark, f"{tmp_dir}/fetched")
    return ingest.land_all(spark, source, f"{tmp_dir}/warehouse")


def spoil(folder, day):
    files = glob.glob(f"{folder}/*/snapshot_date={day}/**/*.parquet", recursive=True)
    assert files
    for file in files:
        with open(file, "w") as out:
            out.write("not a table")


def test_latest_snapshots_open_only_the_newest_date(spark, warehouse):
    before = [sorted(map(str, fn(spark, warehouse).collect())) for fn in (
        quotes.top_gainers, valuation.pe_by_year, index.index_range_stats)]
    spoil(warehouse, "2024-01-02")
    after = [sorted(map(str, fn(spark, warehouse).collect())) for fn in (
        quotes.top_gainers, valuation.pe_by_year, index.index_range_stats)]
    assert before == after and all(after)
    assert reports.stats_digest(spark, warehouse).first().report_date == d("2024-01-03")


def test_an_earlier_date_opens_only_its_own_folder(spark, warehouse):
    spoil(warehouse, "2024-01-03")
    assert quotes.market_breadth(spark, warehouse, as_of="2024-01-02").first().up_count == 2
    assert quotes.market_breadth(spark, warehouse, as_of=d("2023-12-31")).first().up_count == 0


def test_folders_count_only_with_all_their_levels(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/snapshot_date=2024-01-01")
    assert not has_partition(spark, tmp_dir, ["snapshot_date", "run_id"])
    os.makedirs(f"{tmp_dir}/snapshot_date=2024-01-02/run_id=7")
    assert has_partition(spark, tmp_dir, ["snapshot_date", "run_id"])
    assert not has_partition(spark, f"{tmp_dir}/absent", ["snapshot_date"])
