-- For each quote date, the newest valuation and default-index bar landings on or before it.
WITH d AS (SELECT DISTINCT snapshot_date AS report_date FROM spot_quotes)
SELECT report_date,
    (SELECT max(v.snapshot_date) FROM market_valuation v WHERE v.snapshot_date <= d.report_date) AS valuation_date,
    (SELECT max(b.snapshot_date) FROM index_bars b
      WHERE b.symbol = 'sh000300' AND b.snapshot_date <= d.report_date) AS bars_date
FROM d
