-- Per bar: landings carrying it, and volume and amount in its first and newest landing.
WITH runs AS (
    SELECT snapshot_date, symbol, run_id, min(landed_at) AS first_landed_at
    FROM index_bars GROUP BY snapshot_date, symbol, run_id
), kept AS (
    SELECT snapshot_date, symbol, run_id FROM runs
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, symbol ORDER BY first_landed_at, run_id) = 1
), rows AS (
    SELECT b.symbol, CASE
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(date, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(date, '[0-9]{8}') THEN TRY_STRPTIME(date, '%Y%m%d')::DATE
            WHEN regexp_full_match(date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN TRY_STRPTIME(date, '%Y/%m/%d')::DATE
        END AS bar_date, b.snapshot_date, b.landed_at,
           CASE WHEN isnan(TRY_CAST(trim(b.volume) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(b.volume) AS DOUBLE) END AS volume, CASE WHEN isnan(TRY_CAST(trim(b.amount) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(b.amount) AS DOUBLE) END AS amount
    FROM index_bars b JOIN kept USING (snapshot_date, symbol, run_id)
), per_landing AS (
    SELECT symbol, bar_date, snapshot_date, volume, amount FROM rows
    WHERE bar_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_date, snapshot_date
        ORDER BY landed_at DESC, volume DESC NULLS LAST, amount DESC NULLS LAST) = 1
)
SELECT symbol, bar_date, count(*) AS n_landings,
       min(snapshot_date) AS first_snapshot_date, max(snapshot_date) AS last_snapshot_date,
       arg_min_null(volume, snapshot_date) AS first_volume, arg_max_null(volume, snapshot_date) AS last_volume,
       arg_min_null(amount, snapshot_date) AS first_amount, arg_max_null(amount, snapshot_date) AS last_amount
FROM per_landing GROUP BY symbol, bar_date
