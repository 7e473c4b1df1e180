-- uses: feature_frame
-- Leave-one-out market-day population deviation.
SELECT market, ticker, date, peer_stddev FROM feature_frame
