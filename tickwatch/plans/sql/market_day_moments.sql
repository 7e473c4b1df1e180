-- uses: feature_frame
-- Exact sum, count and sum of squares of the changes per market and day.
SELECT market, date,
       sum(xh)::DOUBLE / 100 AS sum_x, count(xh) AS count_x, sum(xh * xh)::DOUBLE / 10000 AS sum_sq_x
FROM (SELECT market, date, round(daily_variation_pct::DECIMAL(38,2) * 100)::HUGEINT AS xh FROM feature_frame)
GROUP BY market, date
