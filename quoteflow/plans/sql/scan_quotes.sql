-- Every quote row of every run, values as text.
SELECT snapshot_date, code, name, price, change_amt, change_pct, bid, ask, prev_close, open, high, low, volume, amount, ts FROM spot_quotes
