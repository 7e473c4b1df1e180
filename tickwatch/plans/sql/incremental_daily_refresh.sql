-- uses: feature_frame
-- Feature rows of the latest bar date.
SELECT market, ticker, date, close AS today_close, daily_variation_pct, self_zscore, rolling_observation, daily_market_zscore FROM feature_frame WHERE date = (SELECT max(date) FROM daily_bars)
