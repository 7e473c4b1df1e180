-- uses: feature_frame
-- Scored tickers of market 'eua'.
SELECT DISTINCT ticker FROM feature_frame WHERE market = 'eua' AND rolling_observation = 14 AND daily_variation_pct IS NOT NULL AND self_zscore IS NOT NULL AND daily_market_zscore IS NOT NULL
