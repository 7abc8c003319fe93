"""Landing: first write wins, reruns change nothing, symbols are part of the key."""

import pytest
from pyspark.sql import functions as F

from quoteflow.operators import landing
from quoteflow.plans import ingest
from quoteflow.sources.tables import LandingWidthError, read_quotes
from tests.warehouse import (
    DAY1_BARS,
    DAY1_QUOTES,
    DAY2_QUOTES,
    bar_rows,
    quote_rows,
    write_warehouse,
)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def fetched(spark, tmp_dir):
    # Day 1 landed twice (a second run later the same day, changed values),
    # a late first landing of day 2, and a stray run that reached day 2 first.
    changed = [(c, n, "99.99", *rest[1:]) for (c, n, *rest) in DAY1_QUOTES[:2]]
    quotes = (quote_rows("2024-01-02", DAY1_QUOTES)
              + quote_rows("2024-01-02", changed, attempt=2, landed="2024-01-02 19:00:00")
              + quote_rows("2024-01-03", DAY2_QUOTES, landed="2024-01-05 09:00:00")
              + quote_rows("2024-01-03", DAY2_QUOTES[:1], attempt=2, landed="2024-01-06 09:00:00"))
    bars = (bar_rows("2024-01-02", DAY1_BARS)
            + bar_rows("2024-01-02", DAY1_BARS[:1], symbol="sh000905")
            + bar_rows("2024-01-02", DAY1_BARS[:2], attempt=2, landed="2024-01-02 20:00:00"))
    return write_warehouse(spark, f"{tmp_dir}/in", quotes, bars, [])


def test_first_run_wins(spark, fetched, tmp_dir):
    out = ingest.land_quote_snapshots(spark, fetched, f"{tmp_dir}/landed")
    got = {(r.snapshot_date.isoformat(), r.run_id) for r in out.select("snapshot_date", "run_id").distinct().collect()}
    assert got == {("2024-01-02", 2024010201), ("2024-01-03", 2024010301)}
    assert out.count() == len(DAY1_QUOTES) + len(DAY2_QUOTES)


def test_landing_twice_changes_nothing(spark, fetched, tmp_dir):
    target = f"{tmp_dir}/landed"
    once = rows(ingest.land_quote_snapshots(spark, fetched, target))
    twice = rows(ingest.land_quote_snapshots(spark, fetched, target))
    assert once == twice


def test_landing_in_arrival_batches_equals_landing_at_once(spark, fetched, tmp_dir):
    incoming = read_quotes(spark, fetched)
    at_once = f"{tmp_dir}/at_once"
    ingest.land(incoming, at_once, landing.QUOTE_KEYS, ["snapshot_date"])
    batched = f"{tmp_dir}/batched"
    cut = "2024-01-04 00:00:00"
    runs = incoming.groupBy("snapshot_date", "run_id").agg(F.min("landed_at").alias("first"))
    early = runs.where(F.col("first") < F.lit(cut).cast("timestamp_ntz")).select("snapshot_date", "run_id")
    ingest.land(incoming.join(early, ["snapshot_date", "run_id"], "left_semi"), batched,
                landing.QUOTE_KEYS, ["snapshot_date"])
    ingest.land(incoming.join(early, ["snapshot_date", "run_id"], "left_anti"), batched,
                landing.QUOTE_KEYS, ["snapshot_date"])
    assert rows(spark.read.parquet(at_once)) == rows(spark.read.parquet(batched))


def test_two_symbols_on_one_date_are_both_kept(spark, fetched, tmp_dir):
    out = ingest.land_index_bars(spark, fetched, f"{tmp_dir}/bars")
    got = {r.symbol: r.n for r in out.groupBy("symbol").agg(F.count("*").alias("n")).collect()}
    assert got == {"sh000300": len(DAY1_BARS), "sh000905": 1}


def test_wrong_width_is_rejected(spark, tmp_dir):
    df = spark.createDataFrame(quote_rows("2024-01-02", DAY1_QUOTES)).toDF(
        "snapshot_date", "run_id", "fetched_at", "landed_at", "code", "name", "price", "change_amt",
        "change_pct", "bid", "ask", "prev_close", "open", "high", "low", "volume", "amount", "ts")
    df.drop("ts").write.parquet(f"{tmp_dir}/w/spot_quotes.parquet")
    with pytest.raises(LandingWidthError):
        read_quotes(spark, f"{tmp_dir}/w")


def test_landing_audit_flags_the_kept_run(spark, fetched):
    audit = ingest.landing_audit(spark, fetched).where("dataset = 'spot_quotes'")
    got = {(r.snapshot_date.isoformat(), r.run_id): (r.kept, r.late_days) for r in audit.collect()}
    assert got[("2024-01-02", 2024010201)] == (True, 0)
    assert got[("2024-01-02", 2024010202)] == (False, 0)
    assert got[("2024-01-03", 2024010301)] == (True, 2)
