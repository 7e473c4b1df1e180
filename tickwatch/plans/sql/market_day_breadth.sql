-- uses: feature_frame
-- Per market and day: tickers with a change, exact mean change, advancers, decliners, breadth.
SELECT market, date, count(daily_variation_pct) AS tickers,
       CASE WHEN count(daily_variation_pct) > 0
            THEN sum(round(daily_variation_pct::DECIMAL(38,2) * 100)::HUGEINT)::DOUBLE / (count(daily_variation_pct) * 100) END AS mean_change,
       count(*) FILTER (WHERE daily_variation_pct > 0) AS advancers,
       count(*) FILTER (WHERE daily_variation_pct < 0) AS decliners,
       CASE WHEN count(daily_variation_pct) > 0
            THEN (count(*) FILTER (WHERE daily_variation_pct > 0) - count(*) FILTER (WHERE daily_variation_pct < 0)) / count(daily_variation_pct) END AS breadth
FROM feature_frame
GROUP BY market, date
