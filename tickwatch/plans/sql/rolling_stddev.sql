-- uses: feature_frame
-- Sample deviation of the previous 14 changes.
SELECT market, ticker, date, rolling_stddev_variation FROM feature_frame
