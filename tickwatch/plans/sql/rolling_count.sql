-- uses: feature_frame
-- Non-null changes among the previous 14 rows.
SELECT market, ticker, date, rolling_observation FROM feature_frame
