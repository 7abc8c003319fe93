-- Merged valuation history: newest landing wins per (market, obs_date).
WITH runs AS (
    SELECT snapshot_date, run_id, min(landed_at) AS first_landed_at
    FROM market_valuation GROUP BY snapshot_date, run_id
), kept AS (
    SELECT snapshot_date, run_id FROM runs
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY first_landed_at, run_id) = 1
), landed AS (
    SELECT v.* FROM market_valuation v JOIN kept USING (snapshot_date, run_id)
), pe AS (
    SELECT snapshot_date, run_id, landed_at, market, date,
        CASE WHEN isnan(TRY_CAST(trim(index_val) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(index_val) AS DOUBLE) END AS index_val, CASE WHEN isnan(TRY_CAST(trim(avg_pe) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(avg_pe) AS DOUBLE) END AS avg_pe,
        CASE WHEN regexp_full_match(substr(date, 1, 4), '[0-9]{4}') THEN CAST(substr(date, 1, 4) AS INTEGER) END AS year
    FROM landed
)
SELECT market, obs_date, index_val, avg_pe, snapshot_date FROM (
    SELECT *, CASE
        WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(date, '%Y-%m-%d')::DATE
        WHEN regexp_full_match(date, '[0-9]{8}') THEN TRY_STRPTIME(date, '%Y%m%d')::DATE
        WHEN regexp_full_match(date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN TRY_STRPTIME(date, '%Y/%m/%d')::DATE
    END AS obs_date
    FROM pe)
WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market, obs_date
    ORDER BY snapshot_date DESC, landed_at DESC, index_val DESC NULLS LAST, avg_pe DESC NULLS LAST) = 1
