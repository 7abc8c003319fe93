-- The report's three boards of every landed date, k = 10.
WITH runs AS (
    SELECT snapshot_date, run_id, min(landed_at) AS first_landed_at
    FROM spot_quotes GROUP BY snapshot_date, run_id
), kept AS (
    SELECT snapshot_date, run_id FROM runs
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY first_landed_at, run_id) = 1
), landed AS (
    SELECT q.* FROM spot_quotes q JOIN kept USING (snapshot_date, run_id)
), usable AS (
    SELECT * FROM (SELECT snapshot_date, code, name,
        CASE WHEN isnan(TRY_CAST(trim(price) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(price) AS DOUBLE) END AS price,
        CASE WHEN isnan(TRY_CAST(trim(change_pct) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(change_pct) AS DOUBLE) END AS change_pct,
        CASE WHEN isnan(TRY_CAST(trim(volume) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(volume) AS DOUBLE) END AS volume_num,
        CASE WHEN isnan(TRY_CAST(trim(amount) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(amount) AS DOUBLE) END AS amount_num
        FROM landed WHERE code IS NOT NULL AND price IS NOT NULL) WHERE change_pct IS NOT NULL
), entries AS (
    SELECT snapshot_date, 'gainers' AS board, code, name, change_pct AS value, -change_pct AS sort_key FROM usable
    UNION ALL SELECT snapshot_date, 'losers', code, name, change_pct, change_pct FROM usable
    UNION ALL SELECT snapshot_date, 'turnover', code, name, amount_num, -amount_num FROM usable
), ranked AS (
    SELECT snapshot_date, board, CAST(row_number() OVER (PARTITION BY snapshot_date, board
               ORDER BY sort_key ASC NULLS LAST, code ASC NULLS FIRST, name ASC NULLS FIRST) AS INTEGER) AS rank,
           code, name, value
    FROM entries
)
SELECT * FROM ranked WHERE rank <= 10
