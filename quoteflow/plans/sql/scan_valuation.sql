-- Every valuation row with index level and P/E as doubles.
SELECT snapshot_date, market, date, CASE WHEN isnan(TRY_CAST(trim(index_val) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(index_val) AS DOUBLE) END AS index_val, CASE WHEN isnan(TRY_CAST(trim(avg_pe) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(avg_pe) AS DOUBLE) END AS avg_pe
FROM market_valuation
