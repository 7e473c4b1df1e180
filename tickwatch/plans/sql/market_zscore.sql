-- uses: feature_frame
-- Change against the other tickers of the market that day.
SELECT market, ticker, date, daily_market_zscore FROM feature_frame
