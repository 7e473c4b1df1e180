-- uses: feature_frame
-- Each scored market with its sorted tickers, the default flag and the date bounds.
SELECT market, list_sort(list(DISTINCT ticker)) AS tickers,
       market = (SELECT min(market) FROM feature_frame WHERE rolling_observation = 14 AND daily_variation_pct IS NOT NULL AND self_zscore IS NOT NULL AND daily_market_zscore IS NOT NULL) AS is_default,
       (SELECT min(date) FROM feature_frame WHERE rolling_observation = 14 AND daily_variation_pct IS NOT NULL AND self_zscore IS NOT NULL AND daily_market_zscore IS NOT NULL) AS first_date,
       (SELECT max(date) FROM feature_frame WHERE rolling_observation = 14 AND daily_variation_pct IS NOT NULL AND self_zscore IS NOT NULL AND daily_market_zscore IS NOT NULL) AS last_date
FROM feature_frame WHERE rolling_observation = 14 AND daily_variation_pct IS NOT NULL AND self_zscore IS NOT NULL AND daily_market_zscore IS NOT NULL
GROUP BY market
