-- The latest year's mean P/E of market all_a, 2 places.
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
), latest AS (SELECT * FROM pe WHERE snapshot_date = (SELECT max(snapshot_date) FROM kept)), yearly AS (
    SELECT year, sum(avg_pe::DECIMAL(24,8))::DOUBLE / count(avg_pe) AS avg_pe_val FROM latest WHERE market = 'all_a' GROUP BY year
)
SELECT round((arg_max_null(avg_pe_val, year) FILTER (WHERE year IS NOT NULL))::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS latest_pe FROM yearly
