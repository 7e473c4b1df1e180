-- uses: feature_frame
-- Warmed-up rows of the brasil and eua markets, tagged with their part.
SELECT market, ticker, date, daily_variation_pct, self_zscore, daily_market_zscore, market AS part FROM feature_frame WHERE rolling_observation = 14 AND market IN ('brasil', 'eua')
