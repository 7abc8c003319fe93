-- Latest snapshot without rows whose raw code or raw price is NULL.
WITH runs AS (
    SELECT snapshot_date, run_id, min(landed_at) AS first_landed_at
    FROM spot_quotes GROUP BY snapshot_date, run_id
), kept AS (
    SELECT snapshot_date, run_id FROM runs
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY first_landed_at, run_id) = 1
), landed AS (
    SELECT q.* FROM spot_quotes q JOIN kept USING (snapshot_date, run_id)
), latest AS (
    SELECT * FROM landed WHERE snapshot_date = (SELECT max(snapshot_date) FROM kept)
)
SELECT snapshot_date, code, name, price, change_amt, change_pct, bid, ask, prev_close, open, high, low, volume, amount, ts FROM latest
WHERE code IS NOT NULL AND price IS NOT NULL
