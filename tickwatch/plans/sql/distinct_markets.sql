-- uses: feature_frame
-- Markets with an eligible (scored) row.
SELECT DISTINCT market FROM feature_frame WHERE rolling_observation = 14 AND daily_variation_pct IS NOT NULL AND self_zscore IS NOT NULL AND daily_market_zscore IS NOT NULL
