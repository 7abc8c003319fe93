-- For every landed date, quotes counted per direction and change band (0-1, 1-3, 3-5, 5-7, over 7 percent).
WITH runs AS (
    SELECT snapshot_date, run_id, min(landed_at) AS first_landed_at
    FROM spot_quotes GROUP BY snapshot_date, run_id
), kept AS (
    SELECT snapshot_date, run_id FROM runs
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY first_landed_at, run_id) = 1
), landed AS (
    SELECT q.* FROM spot_quotes q JOIN kept USING (snapshot_date, run_id)
), clean AS (
    SELECT snapshot_date, code, name,
        CASE WHEN isnan(TRY_CAST(trim(price) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(price) AS DOUBLE) END AS price,
        CASE WHEN isnan(TRY_CAST(trim(change_pct) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(change_pct) AS DOUBLE) END AS change_pct,
        CASE WHEN isnan(TRY_CAST(trim(volume) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(volume) AS DOUBLE) END AS volume_num,
        CASE WHEN isnan(TRY_CAST(trim(amount) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(amount) AS DOUBLE) END AS amount_num
    FROM landed WHERE code IS NOT NULL AND price IS NOT NULL
), banded AS (
    SELECT snapshot_date,
        CASE WHEN change_pct > 0 THEN 'up' WHEN change_pct < 0 THEN 'down' ELSE 'flat' END AS direction,
        CASE WHEN change_pct = 0 THEN 0.0 WHEN abs(change_pct) <= 1 THEN 0.0 WHEN abs(change_pct) <= 3 THEN 1.0
             WHEN abs(change_pct) <= 5 THEN 3.0 WHEN abs(change_pct) <= 7 THEN 5.0 ELSE 7.0 END AS band_low,
        CASE WHEN change_pct = 0 THEN 0.0 WHEN abs(change_pct) <= 1 THEN 1.0 WHEN abs(change_pct) <= 3 THEN 3.0
             WHEN abs(change_pct) <= 5 THEN 5.0 WHEN abs(change_pct) <= 7 THEN 7.0 END AS band_high
    FROM clean WHERE change_pct IS NOT NULL
)
SELECT snapshot_date, direction, band_low, band_high, count(*) AS quote_count
FROM banded GROUP BY snapshot_date, direction, band_low, band_high
