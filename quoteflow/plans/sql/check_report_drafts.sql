-- Stated figures of every draft, and those more than half a unit of their last digit off.
WITH figures AS (
WITH qruns AS (
    SELECT snapshot_date, run_id, min(landed_at) AS first_landed_at
    FROM spot_quotes GROUP BY snapshot_date, run_id
), qkept AS (
    SELECT snapshot_date, run_id FROM qruns
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY first_landed_at, run_id) = 1
), usable AS (
    SELECT q.snapshot_date, CASE WHEN isnan(TRY_CAST(trim(q.change_pct) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(q.change_pct) AS DOUBLE) END AS change_pct
    FROM spot_quotes q JOIN qkept USING (snapshot_date, run_id)
    WHERE q.code IS NOT NULL AND q.price IS NOT NULL
), summary AS (
    SELECT snapshot_date AS report_date,
           count(*) FILTER (WHERE change_pct > 0) AS up_count,
           count(*) FILTER (WHERE change_pct < 0) AS down_count,
           count(*) FILTER (WHERE change_pct = 0) AS flat_count,
           CAST(sign(sum(round(change_pct * 100000000)::HUGEINT)) * ((abs(sum(round(change_pct * 100000000)::HUGEINT)) * 2 + count(change_pct) * 1000000) // (2 * count(change_pct) * 1000000)) AS DOUBLE) / 100 AS avg_change
    FROM usable WHERE change_pct IS NOT NULL GROUP BY snapshot_date
), vruns AS (
    SELECT snapshot_date, run_id, min(landed_at) AS first_landed_at
    FROM market_valuation GROUP BY snapshot_date, run_id
), vkept AS (
    SELECT snapshot_date, run_id FROM vruns
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY first_landed_at, run_id) = 1
), pe AS (
    SELECT v.snapshot_date, CASE WHEN isnan(TRY_CAST(trim(v.avg_pe) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(v.avg_pe) AS DOUBLE) END AS avg_pe,
        CASE WHEN regexp_full_match(substr(v.date, 1, 4), '[0-9]{4}') THEN CAST(substr(v.date, 1, 4) AS INTEGER) END AS year
    FROM market_valuation v JOIN vkept USING (snapshot_date, run_id)
    WHERE v.market = 'all_a'
), yearly AS (
    SELECT snapshot_date, year, sum(avg_pe::DECIMAL(24,8))::DOUBLE / count(avg_pe) AS avg_pe_val
    FROM pe GROUP BY snapshot_date, year
), figures AS (
    SELECT snapshot_date AS valuation_date,
       round((arg_max_null(avg_pe_val, year) FILTER (WHERE year IS NOT NULL))::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS latest_pe,
       round((max(avg_pe_val))::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS pe_max,
       round((min(avg_pe_val))::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS pe_min,
       CAST(sign(sum(round(avg_pe_val * 100000000000000)::HUGEINT)) * ((abs(sum(round(avg_pe_val * 100000000000000)::HUGEINT)) * 2 + count(avg_pe_val) * 1000000000000) // (2 * count(avg_pe_val) * 1000000000000)) AS DOUBLE) / 100 AS pe_mean
    FROM yearly GROUP BY snapshot_date
), dates AS (
    SELECT k.snapshot_date AS report_date,
           (SELECT max(v.snapshot_date) FROM vkept v WHERE v.snapshot_date <= k.snapshot_date) AS valuation_date
    FROM qkept k
)
SELECT d.report_date, d.valuation_date,
       coalesce(s.up_count, 0) AS up_count, coalesce(s.down_count, 0) AS down_count,
       coalesce(s.flat_count, 0) AS flat_count, s.avg_change,
       f.latest_pe, f.pe_max, f.pe_min, f.pe_mean
FROM dates d
LEFT JOIN summary s USING (report_date)
LEFT JOIN figures f ON f.valuation_date = d.valuation_date
), stated AS (
    SELECT report_date, generated_at, length(regexp_replace(coalesce(narrative, ''), '[\s\p{Z}]', '', 'g'))::INTEGER AS n_chars,
        nullif(regexp_extract(narrative, '上涨[^0-9\-，。]{0,2}(-?[0-9]+(\.[0-9]+)?)\s*只', 1), '') AS up,
        nullif(regexp_extract(narrative, '下跌[^0-9\-，。]{0,2}(-?[0-9]+(\.[0-9]+)?)\s*只', 1), '') AS down,
        nullif(regexp_extract(narrative, '平均涨跌幅[^0-9\-，。]{0,2}(-?[0-9]+(\.[0-9]+)?)', 1), '') AS change,
        nullif(regexp_extract(narrative, '(市盈率|PE)均值[^0-9\-，。]{0,2}(-?[0-9]+(\.[0-9]+)?)', 2), '') AS pe
    FROM report_drafts
), compared AS (
    SELECT s.*, f.up_count, f.down_count, f.avg_change, f.latest_pe FROM stated s LEFT JOIN figures f USING (report_date)
)
SELECT report_date, generated_at, n_chars, n_chars BETWEEN 300 AND 500 AS length_ok,
    up::DOUBLE AS stated_up, down::DOUBLE AS stated_down, change::DOUBLE AS stated_change, pe::DOUBLE AS stated_pe,
    list_filter([
        CASE WHEN up IS NOT NULL AND coalesce(abs(up::DOUBLE - up_count) > 0.5 * pow(10, -length(regexp_extract(up, '\.([0-9]+)', 1))) + 1e-9, true) THEN 'up' END,
        CASE WHEN down IS NOT NULL AND coalesce(abs(down::DOUBLE - down_count) > 0.5 * pow(10, -length(regexp_extract(down, '\.([0-9]+)', 1))) + 1e-9, true) THEN 'down' END,
        CASE WHEN change IS NOT NULL AND coalesce(abs(change::DOUBLE - avg_change) > 0.5 * pow(10, -length(regexp_extract(change, '\.([0-9]+)', 1))) + 1e-9, true) THEN 'change' END,
        CASE WHEN pe IS NOT NULL AND coalesce(abs(pe::DOUBLE - latest_pe) > 0.5 * pow(10, -length(regexp_extract(pe, '\.([0-9]+)', 1))) + 1e-9, true) THEN 'pe' END
    ], lambda x: x IS NOT NULL) AS wrong_figures
FROM compared
