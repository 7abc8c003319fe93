-- Cleaned quotes of the latest snapshot.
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
SELECT snapshot_date, code, name,
        CASE WHEN isnan(TRY_CAST(trim(price) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(price) AS DOUBLE) END AS price,
        CASE WHEN isnan(TRY_CAST(trim(change_pct) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(change_pct) AS DOUBLE) END AS change_pct,
        CASE WHEN isnan(TRY_CAST(trim(volume) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(volume) AS DOUBLE) END AS volume_num,
        CASE WHEN isnan(TRY_CAST(trim(amount) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(amount) AS DOUBLE) END AS amount_num
FROM latest WHERE code IS NOT NULL AND price IS NOT NULL
