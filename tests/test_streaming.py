"""Streamed landings, one micro-batch at a time.  All rows are made up for the tests."""

import os

from quoteflow.streaming import jobs
from tests.warehouse import DAY1_QUOTES, DAY2_QUOTES, QUOTE_SCHEMA, quote_rows

GOOD = DAY2_QUOTES
NO_CHANGE = [(*GOOD[0][:4], None, *GOOD[0][5:])]


def feed(spark, out, batches, first=0, **outputs):
    """Send each batch through a new handler, as after a restart."""
    for i, rows in enumerate(batches, first):
        jobs.quote_stream(out, **outputs)(spark.createDataFrame(rows, QUOTE_SCHEMA), i)


def test_summary_goes_on_after_a_batch_without_figures(spark, tmp_dir):
    feed(spark, tmp_dir, [quote_rows("2024-01-02", NO_CHANGE)], land=False, summary=True)
    assert jobs.read_summary(spark, tmp_dir).count() == 0
    feed(spark, tmp_dir, [quote_rows("2024-01-03", GOOD)], 1, land=False, summary=True)
    (row,) = jobs.read_summary(spark, tmp_dir).collect()
    assert (row.up_count, row.down_count, row.avg_change) == (1, 1, -1.0)


def test_good_rows_only_leave_an_empty_quarantine(spark, tmp_dir):
    feed(spark, tmp_dir, [quote_rows("2024-01-03", GOOD)], land=False, quarantine=True)
    assert jobs.read_quarantine(spark, tmp_dir).count() == 0


def test_later_run_and_repeated_batch_change_nothing(spark, tmp_dir):
    first = quote_rows("2024-01-02", DAY1_QUOTES)
    later = quote_rows("2024-01-02", GOOD, attempt=2, landed="2024-01-02 20:00:00")
    feed(spark, tmp_dir, [first, later])
    feed(spark, tmp_dir, [later], 1)
    landed = jobs.read_landed_quotes(spark, tmp_dir)
    assert landed.count() == len(DAY1_QUOTES)
    assert {r.run_id for r in landed.collect()} == {2024010201}


def test_a_batch_looks_up_the_owners_of_its_own_dates_only(spark, tmp_dir):
    feed(spark, tmp_dir, [quote_rows(f"2024-01-0{day}", GOOD) for day in (2, 3)])
    later = quote_rows("2024-01-03", GOOD, attempt=2, landed="2024-01-03 20:00:00")
    batch = spark.createDataFrame(later + quote_rows("2024-01-04", GOOD), QUOTE_SCHEMA)
    owners = jobs.quote_stream(tmp_dir).owners(batch, 2).collect()
    assert sorted((str(o.snapshot_date), o.run_id, o._new) for o in owners) == [
        ("2024-01-03", 2024010301, False), ("2024-01-04", 2024010401, True)]


def test_landed_rows_are_written_without_a_shuffle(spark, tmp_dir):
    landed = spark.createDataFrame(quote_rows("2024-01-02", GOOD), QUOTE_SCHEMA)
    (output,) = jobs.quote_stream(tmp_dir).outputs
    spark.sparkContext.setJobGroup("write-landed", "write landed rows")
    try:
        output.write(landed, 0)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup("write-landed")]
    assert stages == [1]


def test_a_batch_reaches_the_table_as_one_folder(spark, tmp_dir):
    days = [row for day in (2, 3, 4) for row in quote_rows(f"2024-01-0{day}", GOOD)]
    for _ in range(2):  # the second time as after a failure
        feed(spark, tmp_dir, [days])
    assert [name for name in os.listdir(f"{tmp_dir}/landed") if "=" in name] == ["batch_id=0"]
    assert jobs.read_landed_quotes(spark, tmp_dir).count() == len(days)
