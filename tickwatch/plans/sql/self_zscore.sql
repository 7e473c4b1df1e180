-- uses: feature_frame
-- Change against the previous 14 changes.
SELECT market, ticker, date, self_zscore FROM feature_frame
