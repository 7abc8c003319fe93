-- Published reports generated before their quotes or valuation had landed.
WITH published AS (
    SELECT report_date, max(generated_at) AS generated_at FROM report_drafts
    WHERE regexp_matches(narrative, '[^\s\p{Z}]') GROUP BY report_date
), quote_runs AS (
    SELECT snapshot_date, run_id, min(landed_at) AS first_landed_at, max(landed_at) AS quotes_landed_at
    FROM spot_quotes GROUP BY snapshot_date, run_id
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY min(landed_at), run_id) = 1
), valuation_runs AS (
    SELECT snapshot_date, run_id, min(landed_at) AS first_landed_at, max(landed_at) AS valuation_landed_at
    FROM market_valuation GROUP BY snapshot_date, run_id
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY min(landed_at), run_id) = 1
), timed AS (
    SELECT p.*, q.quotes_landed_at, v.valuation_landed_at
    FROM published p LEFT JOIN quote_runs q ON q.snapshot_date = p.report_date
    LEFT JOIN valuation_runs v ON v.snapshot_date = (
        SELECT max(snapshot_date) FROM valuation_runs WHERE snapshot_date <= p.report_date)
), judged AS (
    SELECT *, CASE WHEN quotes_landed_at IS NULL THEN 'no_quotes' WHEN generated_at < quotes_landed_at THEN 'late_quotes'
        WHEN generated_at < valuation_landed_at THEN 'late_valuation' END AS reason
    FROM timed
)
SELECT * FROM judged WHERE reason IS NOT NULL
