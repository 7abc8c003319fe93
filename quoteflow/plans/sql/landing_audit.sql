-- One row per landing of every dataset: rows, first arrival, lateness, kept flag.
SELECT 'spot_quotes' AS dataset, snapshot_date, run_id, count(*) AS n_rows,
       min(landed_at) AS first_landed_at,
       CAST(CAST(min(landed_at) AS DATE) - snapshot_date AS INTEGER) AS late_days,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY min(landed_at), run_id) = 1 AS kept
FROM spot_quotes GROUP BY snapshot_date, run_id
UNION ALL
SELECT 'index_bars' AS dataset, snapshot_date, run_id, count(*) AS n_rows,
       min(landed_at) AS first_landed_at,
       CAST(CAST(min(landed_at) AS DATE) - snapshot_date AS INTEGER) AS late_days,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY min(landed_at), run_id) = 1 AS kept
FROM index_bars GROUP BY snapshot_date, run_id
UNION ALL
SELECT 'market_valuation' AS dataset, snapshot_date, run_id, count(*) AS n_rows,
       min(landed_at) AS first_landed_at,
       CAST(CAST(min(landed_at) AS DATE) - snapshot_date AS INTEGER) AS late_days,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY min(landed_at), run_id) = 1 AS kept
FROM market_valuation GROUP BY snapshot_date, run_id
