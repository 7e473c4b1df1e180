-- uses: feature_frame
-- Mean of the previous 14 changes.
SELECT market, ticker, date, rolling_avg_variation FROM feature_frame
