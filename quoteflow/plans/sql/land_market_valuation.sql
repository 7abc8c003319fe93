-- Rows of the kept run of every date, text unchanged.
WITH runs AS (
    SELECT snapshot_date, run_id, min(landed_at) AS first_landed_at
    FROM market_valuation GROUP BY snapshot_date, run_id
), kept AS (
    SELECT snapshot_date, run_id FROM runs
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY first_landed_at, run_id) = 1
)
SELECT v.snapshot_date, v.run_id, v.market, v.date, v.index_val, v.avg_pe
FROM market_valuation v JOIN kept USING (snapshot_date, run_id)
