-- Row counts and canonical columns of each input and of the cleaned quotes.
SELECT 'spot' AS dataset, count(*) AS n_rows, 14 AS n_cols,
       'code,name,price,change_amt,change_pct,bid,ask,prev_close,open,high,low,volume,amount,ts' AS columns
FROM spot_quotes
UNION ALL
SELECT 'hist', count(*), 7, 'date,open,close,high,low,volume,amount' FROM index_bars
UNION ALL
SELECT 'pe', count(*), 3, 'date,index_val,avg_pe' FROM market_valuation
UNION ALL
SELECT 'spot_clean', count(*), 6, 'code,name,price,change_pct,volume_num,amount_num'
FROM spot_quotes WHERE code IS NOT NULL AND price IS NOT NULL
