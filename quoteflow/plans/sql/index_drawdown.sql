-- Every bar of the merged history with its running peak close and the drawdown from it.
WITH runs AS (
    SELECT snapshot_date, symbol, run_id, min(landed_at) AS first_landed_at
    FROM index_bars GROUP BY snapshot_date, symbol, run_id
), kept AS (
    SELECT snapshot_date, symbol, run_id FROM runs
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, symbol ORDER BY first_landed_at, run_id) = 1
), landed AS (
    SELECT b.* FROM index_bars b JOIN kept USING (snapshot_date, symbol, run_id)
), typed AS (
    SELECT snapshot_date, symbol, landed_at, date,
        CASE WHEN isnan(TRY_CAST(trim(open) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(open) AS DOUBLE) END AS open, CASE WHEN isnan(TRY_CAST(trim(close) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(close) AS DOUBLE) END AS close, CASE WHEN isnan(TRY_CAST(trim(high) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(high) AS DOUBLE) END AS high,
        CASE WHEN isnan(TRY_CAST(trim(low) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(low) AS DOUBLE) END AS low, CASE WHEN isnan(TRY_CAST(trim(volume) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(volume) AS DOUBLE) END AS volume, CASE WHEN isnan(TRY_CAST(trim(amount) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(amount) AS DOUBLE) END AS amount
    FROM landed
), bars AS (
    SELECT *, round(((close - open) / nullif(open, 0) * 100)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS change_pct FROM typed
), history AS (
    SELECT symbol, bar_date, open, close, high, low, volume, amount, snapshot_date FROM (
        SELECT *, CASE
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(date, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(date, '[0-9]{8}') THEN TRY_STRPTIME(date, '%Y%m%d')::DATE
            WHEN regexp_full_match(date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN TRY_STRPTIME(date, '%Y/%m/%d')::DATE
        END AS bar_date
        FROM typed)
    WHERE bar_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_date
        ORDER BY snapshot_date DESC, landed_at DESC, open DESC NULLS LAST, close DESC NULLS LAST,
                 high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST,
                 amount DESC NULLS LAST) = 1
), peaks AS (
    SELECT symbol, bar_date, close,
        max(close) OVER (PARTITION BY symbol ORDER BY bar_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_close
    FROM history
)
SELECT symbol, bar_date, close, peak_close,
    round(((close - peak_close) / nullif(peak_close, 0) * 100)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS drawdown_pct
FROM peaks
