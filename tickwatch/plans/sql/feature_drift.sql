-- uses: feature_frame
-- Monthly count, mean and population deviation of the model features of scored rows.
SELECT market, date_trunc('month', date)::DATE AS month, count(*) AS rows,
       avg(daily_variation_pct) AS daily_variation_pct_mean, stddev_pop(daily_variation_pct) AS daily_variation_pct_stddev,
       avg(self_zscore) AS self_zscore_mean, stddev_pop(self_zscore) AS self_zscore_stddev,
       avg(daily_market_zscore) AS daily_market_zscore_mean, stddev_pop(daily_market_zscore) AS daily_market_zscore_stddev
FROM feature_frame
WHERE rolling_observation = 14 AND daily_variation_pct IS NOT NULL AND self_zscore IS NOT NULL AND daily_market_zscore IS NOT NULL
GROUP BY market, date_trunc('month', date)
