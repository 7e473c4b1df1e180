-- us_quotes with lower-case column names (already lower case).
SELECT index, date, ticker, close, high, low, open, volume, adj_close, fetched_at FROM us_quotes
