-- The report's P/E figures for every market and landed quote date, valuation as of that date.
WITH qruns AS (
    SELECT snapshot_date, run_id, min(landed_at) AS first_landed_at
    FROM spot_quotes GROUP BY snapshot_date, run_id
), qkept AS (
    SELECT snapshot_date, run_id FROM qruns
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY first_landed_at, run_id) = 1
), vruns AS (
    SELECT snapshot_date, run_id, min(landed_at) AS first_landed_at
    FROM market_valuation GROUP BY snapshot_date, run_id
), vkept AS (
    SELECT snapshot_date, run_id FROM vruns
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY first_landed_at, run_id) = 1
), pe AS (
    SELECT v.snapshot_date, v.market, CASE WHEN isnan(TRY_CAST(trim(v.avg_pe) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(v.avg_pe) AS DOUBLE) END AS avg_pe,
        CASE WHEN regexp_full_match(substr(v.date, 1, 4), '[0-9]{4}') THEN CAST(substr(v.date, 1, 4) AS INTEGER) END AS year
    FROM market_valuation v JOIN vkept USING (snapshot_date, run_id)
), yearly AS (
    SELECT snapshot_date, market, year, sum(avg_pe::DECIMAL(24,8))::DOUBLE / count(avg_pe) AS avg_pe_val
    FROM pe GROUP BY snapshot_date, market, year
), figures AS (
    SELECT snapshot_date AS valuation_date, market,
       round((arg_max_null(avg_pe_val, year) FILTER (WHERE year IS NOT NULL))::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS latest_pe,
       round((max(avg_pe_val))::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS pe_max,
       round((min(avg_pe_val))::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS pe_min,
       CAST(sign(sum(round(avg_pe_val * 100000000000000)::HUGEINT)) * ((abs(sum(round(avg_pe_val * 100000000000000)::HUGEINT)) * 2 + count(avg_pe_val) * 1000000000000) // (2 * count(avg_pe_val) * 1000000000000)) AS DOUBLE) / 100 AS pe_mean
    FROM yearly GROUP BY snapshot_date, market
), dates AS (
    SELECT k.snapshot_date AS report_date,
           (SELECT max(v.snapshot_date) FROM vkept v WHERE v.snapshot_date <= k.snapshot_date) AS valuation_date
    FROM qkept k
)
SELECT d.report_date, d.valuation_date, f.market,
       f.latest_pe, f.pe_max, f.pe_min, f.pe_mean
FROM dates d
LEFT JOIN figures f ON f.valuation_date = d.valuation_date
