-- uses: feature_frame
-- Warmed-up moves ranked by absolute self z-score, nulls last.
SELECT market, ticker, date, daily_variation_pct, self_zscore, daily_market_zscore,
       row_number() OVER (ORDER BY abs(self_zscore) DESC NULLS LAST, ticker, date, market) AS move_rank
FROM feature_frame WHERE rolling_observation = 14
