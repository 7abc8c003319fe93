-- Last quote of the day per (snapshot_date, code) from the kept run.
WITH runs AS (
    SELECT snapshot_date, run_id, min(landed_at) AS first_landed_at
    FROM spot_quotes GROUP BY snapshot_date, run_id
), kept AS (
    SELECT snapshot_date, run_id FROM runs
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY first_landed_at, run_id) = 1
), last_quotes AS (
    SELECT q.* FROM spot_quotes q JOIN kept USING (snapshot_date, run_id)
    WHERE code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, code
        ORDER BY ts DESC NULLS LAST, fetched_at DESC NULLS LAST, name DESC NULLS LAST, price DESC NULLS LAST,
                 change_pct DESC NULLS LAST, volume DESC NULLS LAST, amount DESC NULLS LAST) = 1
)
SELECT snapshot_date, code, name,
    CASE WHEN isnan(TRY_CAST(trim(price) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(price) AS DOUBLE) END AS price,
    CASE WHEN isnan(TRY_CAST(trim(change_pct) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(change_pct) AS DOUBLE) END AS change_pct,
    CASE WHEN isnan(TRY_CAST(trim(volume) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(volume) AS DOUBLE) END AS volume_num,
    CASE WHEN isnan(TRY_CAST(trim(amount) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(amount) AS DOUBLE) END AS amount_num, ts
FROM last_quotes
