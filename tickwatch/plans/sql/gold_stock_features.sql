-- uses: feature_frame
-- The gold feature table.
SELECT market, ticker, date, close AS today_close, daily_variation_pct, self_zscore, rolling_observation, daily_market_zscore FROM feature_frame
