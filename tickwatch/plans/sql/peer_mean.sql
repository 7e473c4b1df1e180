-- uses: feature_frame
-- Leave-one-out market-day mean.
SELECT market, ticker, date, peer_mean FROM feature_frame
