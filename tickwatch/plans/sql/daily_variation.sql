-- uses: feature_frame
-- Rounded percent change from the previous close.
SELECT market, ticker, date, daily_variation_pct FROM feature_frame
