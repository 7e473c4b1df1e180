-- Every intermediate feature column, one row per (market, ticker, date).
-- DuckDB over the daily_bars view.  Changes are held as integer hundredths
-- (hugeint) so sums, sums of squares and variance numerators are exact.
WITH reduced AS (
    SELECT market, ticker, date,
           max(CASE WHEN isnan(close) THEN NULL ELSE close END) AS close
    FROM daily_bars
    GROUP BY market, ticker, date
),
lagged AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date, market) AS previous_close
    FROM reduced
),
changed AS (
    SELECT *,
           CASE WHEN close IS NOT NULL AND previous_close IS NOT NULL AND previous_close <> 0
                THEN round(printf('%.14e', (close - previous_close) / previous_close * 100)::DECIMAL(38,18), 2)::DOUBLE + 0.0
           END AS daily_variation_pct
    FROM lagged
),
hundredths AS (
    SELECT *, round(daily_variation_pct::DECIMAL(38,2) * 100)::HUGEINT AS xh FROM changed
),
rolled AS (
    SELECT *,
           count(xh) OVER w AS rolling_observation,
           sum(xh) OVER w AS roll_s,
           sum(xh * xh) OVER w AS roll_q
    FROM hundredths
    WINDOW w AS (PARTITION BY ticker ORDER BY date, market ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
),
moments AS (
    SELECT market, date, count(xh) AS n_day, sum(xh) AS s_day, sum(xh * xh) AS q_day
    FROM hundredths
    GROUP BY market, date
),
self_stats AS (
    SELECT r.*,
           rolling_observation * roll_q - roll_s * roll_s AS roll_spread,
           m.n_day, m.s_day, m.q_day
    FROM rolled r JOIN moments m USING (market, date)
),
peer AS (
    SELECT *,
           n_day - 1 AS m_others,
           s_day - xh AS s_others,
           q_day - xh * xh AS q_others
    FROM self_stats
),
peer2 AS (
    SELECT *,
           CASE WHEN xh IS NOT NULL AND m_others >= 1 THEN m_others * q_others - s_others * s_others END AS peer_spread
    FROM peer
),
zs AS (
    SELECT *,
           CASE WHEN xh IS NOT NULL AND rolling_observation >= 2 AND roll_spread <> 0
                THEN (rolling_observation * xh - roll_s)::DOUBLE
                     / sqrt(((roll_spread * rolling_observation)::DOUBLE) / (rolling_observation - 1))
           END AS self_z_raw,
           CASE WHEN xh IS NOT NULL AND m_others >= 1 AND peer_spread <> 0
                THEN (m_others * xh - s_others)::DOUBLE / sqrt(peer_spread::DOUBLE)
           END AS market_z_raw
    FROM peer2
)
SELECT market, ticker, date, close, previous_close, daily_variation_pct,
       rolling_observation,
       CASE WHEN rolling_observation > 0 THEN roll_s::DOUBLE / (rolling_observation * 100) END AS rolling_avg_variation,
       CASE WHEN rolling_observation >= 2 THEN sqrt(roll_spread::DOUBLE / (rolling_observation * (rolling_observation - 1))) / 100 END AS rolling_stddev_variation,
       CASE WHEN self_z_raw IS NOT NULL THEN round(printf('%.14e', self_z_raw)::DECIMAL(38,18), 2)::DOUBLE + 0.0 END AS self_zscore,
       n_day AS market_day_count,
       CASE WHEN xh IS NOT NULL AND m_others >= 1 THEN s_others::DOUBLE / (m_others * 100) END AS peer_mean,
       peer_spread::DOUBLE / (m_others * m_others * 10000) AS peer_variance,
       sqrt(peer_spread::DOUBLE) / (m_others * 100) AS peer_stddev,
       CASE WHEN market_z_raw IS NOT NULL THEN round(printf('%.14e', market_z_raw)::DECIMAL(38,18), 2)::DOUBLE + 0.0 END AS daily_market_zscore
FROM zs
