-- uses: feature_frame
-- Leave-one-out market-day population variance.
SELECT market, ticker, date, peer_variance FROM feature_frame
