-- Rows of the kept run of every date, vendor text unchanged.
WITH runs AS (
    SELECT snapshot_date, run_id, min(landed_at) AS first_landed_at
    FROM spot_quotes GROUP BY snapshot_date, run_id
), kept AS (
    SELECT snapshot_date, run_id FROM runs
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY first_landed_at, run_id) = 1
), landed AS (
    SELECT q.* FROM spot_quotes q JOIN kept USING (snapshot_date, run_id)
)
SELECT snapshot_date, run_id, code, name, price, change_amt, change_pct, bid, ask, prev_close, open, high, low, volume, amount, ts FROM landed
