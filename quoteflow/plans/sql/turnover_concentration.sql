-- Per landed quote date: share of turnover taken by the 10 largest cleaned quotes.
WITH runs AS (
    SELECT snapshot_date, run_id, min(landed_at) AS first_landed_at
    FROM spot_quotes GROUP BY snapshot_date, run_id
), kept AS (
    SELECT snapshot_date, run_id FROM runs
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY first_landed_at, run_id) = 1
), q AS (
    SELECT q.snapshot_date, CASE WHEN isnan(TRY_CAST(trim(q.amount) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(q.amount) AS DOUBLE) END AS amount_num
    FROM spot_quotes q JOIN kept USING (snapshot_date, run_id)
    WHERE q.code IS NOT NULL AND q.price IS NOT NULL
), a AS (
    SELECT snapshot_date, amount_num::DECIMAL(30,4) AS amt,
           row_number() OVER (PARTITION BY snapshot_date ORDER BY amount_num DESC) AS r
    FROM q WHERE amount_num IS NOT NULL
)
SELECT snapshot_date, count(*) AS n_quotes, sum(amt)::DOUBLE AS total_amount,
       sum(amt) FILTER (WHERE r <= 10)::DOUBLE AS top_amount,
       round((sum(amt) FILTER (WHERE r <= 10) * 100)::DECIMAL(38,10) / sum(amt), 2)::DOUBLE AS top_share_pct
FROM a GROUP BY snapshot_date
