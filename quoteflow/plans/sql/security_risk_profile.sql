-- Volatility, beta against the mean quote, and deepest fall from a running high, per code.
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
                 change_amt DESC NULLS LAST, change_pct DESC NULLS LAST, bid DESC NULLS LAST, ask DESC NULLS LAST,
                 prev_close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                 volume DESC NULLS LAST, amount DESC NULLS LAST) = 1
), kept_days AS (
    SELECT snapshot_date, code, CASE WHEN isnan(TRY_CAST(trim(price) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(price) AS DOUBLE) END AS price,
        CASE WHEN isnan(TRY_CAST(trim(change_pct) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(change_pct) AS DOUBLE) END AS change_pct
    FROM last_quotes
), usable AS (
    SELECT * FROM kept_days WHERE price > 0 AND change_pct IS NOT NULL
), days AS (
    SELECT *, avg(change_pct) OVER (PARTITION BY snapshot_date) AS market,
        max(price) OVER (PARTITION BY code ORDER BY snapshot_date) AS peak
    FROM usable
)
SELECT code, count(*)::INTEGER AS n_days, stddev_samp(change_pct) AS volatility,
    CASE WHEN count(*) > 1 AND max(market) - min(market) > 1e-12 THEN covar_samp(change_pct, market) / var_samp(market) END AS beta,
    max((peak - price) / peak * 100) AS max_drawdown
FROM days GROUP BY code
