-- Every bar row with the six numeric columns as doubles.
SELECT snapshot_date, symbol, date,
    CASE WHEN isnan(TRY_CAST(trim(open) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(open) AS DOUBLE) END AS open, CASE WHEN isnan(TRY_CAST(trim(close) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(close) AS DOUBLE) END AS close, CASE WHEN isnan(TRY_CAST(trim(high) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(high) AS DOUBLE) END AS high,
    CASE WHEN isnan(TRY_CAST(trim(low) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(low) AS DOUBLE) END AS low, CASE WHEN isnan(TRY_CAST(trim(volume) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(volume) AS DOUBLE) END AS volume, CASE WHEN isnan(TRY_CAST(trim(amount) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(amount) AS DOUBLE) END AS amount
FROM index_bars
