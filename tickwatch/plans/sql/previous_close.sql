-- uses: feature_frame
-- Close of the previous row of each series.
SELECT market, ticker, date, close, previous_close FROM feature_frame
