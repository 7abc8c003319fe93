-- Landed quote rows with the first reason each is unusable.
WITH runs AS (
    SELECT snapshot_date, run_id, min(landed_at) AS first_landed_at
    FROM spot_quotes GROUP BY snapshot_date, run_id
), kept AS (
    SELECT snapshot_date, run_id FROM runs
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY first_landed_at, run_id) = 1
), landed AS (
    SELECT q.* FROM spot_quotes q JOIN kept USING (snapshot_date, run_id)
), reasons AS (
    SELECT snapshot_date, run_id, code, name, price, change_pct,
        CASE WHEN code IS NULL THEN 'missing_code'
             WHEN price IS NULL THEN 'missing_price'
             WHEN (CASE WHEN isnan(TRY_CAST(trim(price) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(price) AS DOUBLE) END) IS NULL THEN 'bad_price'
             WHEN (CASE WHEN isnan(TRY_CAST(trim(change_pct) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(change_pct) AS DOUBLE) END) IS NULL THEN 'missing_change'
        END AS reason
    FROM landed
)
SELECT * FROM reasons WHERE reason IS NOT NULL
