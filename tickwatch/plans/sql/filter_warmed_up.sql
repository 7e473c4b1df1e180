-- uses: feature_frame
-- Feature rows whose previous 14 changes are all present.
SELECT market, ticker, date, daily_variation_pct, self_zscore, daily_market_zscore FROM feature_frame WHERE rolling_observation = 14
