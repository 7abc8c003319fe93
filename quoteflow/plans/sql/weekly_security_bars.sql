-- Weekly bars per code from closing quotes; prices not above 0 count as missing.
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
), days AS (
    SELECT snapshot_date, code, CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start,
        CASE WHEN CASE WHEN isnan(TRY_CAST(trim(price) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(price) AS DOUBLE) END > 0 THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
        CASE WHEN CASE WHEN isnan(TRY_CAST(trim(open) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(open) AS DOUBLE) END > 0 THEN TRY_CAST(trim(open) AS DOUBLE) END AS open,
        CASE WHEN CASE WHEN isnan(TRY_CAST(trim(high) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(high) AS DOUBLE) END > 0 THEN TRY_CAST(trim(high) AS DOUBLE) END AS high,
        CASE WHEN CASE WHEN isnan(TRY_CAST(trim(low) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(low) AS DOUBLE) END > 0 THEN TRY_CAST(trim(low) AS DOUBLE) END AS low,
        CASE WHEN isnan(TRY_CAST(trim(volume) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(volume) AS DOUBLE) END AS volume,
        CASE WHEN isnan(TRY_CAST(trim(amount) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(amount) AS DOUBLE) END AS amount
    FROM last_quotes
), bars AS (
    SELECT code, week_start,
        arg_min(open, snapshot_date) FILTER (WHERE open IS NOT NULL) AS open,
        arg_max(price, snapshot_date) FILTER (WHERE price IS NOT NULL) AS close,
        max(high) AS high, min(low) AS low,
        round(sum(volume::DECIMAL(24,8)), 3)::VARCHAR::DOUBLE AS volume, round(sum(amount::DECIMAL(24,8)), 3)::VARCHAR::DOUBLE AS amount,
        count(price)::INTEGER AS n_days
    FROM days GROUP BY code, week_start
)
SELECT *, CAST(sign(close - open) * ((abs(round((close - open) * 1000000)::HUGEINT) * 20000
            + round(open * 1000000)::HUGEINT) // (2 * round(open * 1000000)::HUGEINT)) AS DOUBLE) / 100 AS change_pct
FROM bars WHERE n_days > 0
