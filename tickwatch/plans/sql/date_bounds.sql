-- uses: feature_frame
-- First and last scored date over all markets.
SELECT min(date) AS first_date, max(date) AS last_date FROM feature_frame WHERE rolling_observation = 14 AND daily_variation_pct IS NOT NULL AND self_zscore IS NOT NULL AND daily_market_zscore IS NOT NULL
