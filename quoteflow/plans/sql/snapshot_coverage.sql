-- Per date: distinct runs of each dataset and the quote lag in days.
WITH dates AS (
    SELECT snapshot_date FROM spot_quotes UNION SELECT snapshot_date FROM index_bars
    UNION SELECT snapshot_date FROM market_valuation
), q AS (
    SELECT snapshot_date, count(DISTINCT run_id) AS n, min(landed_at) AS first_landed_at
    FROM spot_quotes GROUP BY snapshot_date
), b AS (
    SELECT snapshot_date, count(DISTINCT run_id) AS n FROM index_bars GROUP BY snapshot_date
), v AS (
    SELECT snapshot_date, count(DISTINCT run_id) AS n FROM market_valuation GROUP BY snapshot_date
)
SELECT d.snapshot_date,
       CAST(coalesce(q.n, 0) AS INTEGER) AS quote_runs,
       CAST(coalesce(b.n, 0) AS INTEGER) AS bar_runs,
       CAST(coalesce(v.n, 0) AS INTEGER) AS valuation_runs,
       CAST(CAST(q.first_landed_at AS DATE) - d.snapshot_date AS INTEGER) AS quote_lag_days
FROM dates d
LEFT JOIN q USING (snapshot_date) LEFT JOIN b USING (snapshot_date) LEFT JOIN v USING (snapshot_date)
