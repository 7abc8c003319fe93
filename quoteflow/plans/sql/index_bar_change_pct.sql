-- Bars of the default index's latest landing with the same-day return.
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
)
SELECT snapshot_date, symbol, date, open, close, high, low, volume, amount, change_pct
FROM bars
WHERE symbol = 'sh000300'
  AND snapshot_date = (SELECT max(snapshot_date) FROM kept WHERE symbol = 'sh000300')
