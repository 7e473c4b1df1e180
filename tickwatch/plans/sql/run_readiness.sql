-- Every run from a bar's own day to its last landing, each with the bars it saw.
WITH landings AS (
    SELECT DISTINCT ticker, CAST(date AS DATE) AS day, epoch_us(fetched_at) AS seen_at, volume,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open
    FROM us_quotes
), latest AS (
    SELECT * FROM landings
    QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY seen_at DESC) = 1
), lags AS (
    SELECT day, unnest(range(0, 2 + greatest(0, (max(seen_at) - epoch_us(day::TIMESTAMP)) // 86400000000))) AS run_lag
    FROM landings GROUP BY day
), seen AS (
    SELECT g.run_lag, l.*
    FROM lags g JOIN landings l
      ON l.day = g.day AND l.seen_at <= epoch_us(g.day::TIMESTAMP) + g.run_lag * 86400000000 + 75600000000
    QUALIFY row_number() OVER (PARTITION BY g.run_lag, l.ticker, l.day ORDER BY l.seen_at DESC) = 1
), counts AS (
    SELECT g.day, g.run_lag,
           count(f.close) AS tickers,
           count(*) FILTER (f.close IS NOT NULL AND s.close IS NOT NULL) AS landed,
           count(*) FILTER (f.close IS NOT NULL AND s.close = f.close
                            AND s.high IS NOT DISTINCT FROM f.high AND s.low IS NOT DISTINCT FROM f.low
                            AND s.open IS NOT DISTINCT FROM f.open AND s.volume IS NOT DISTINCT FROM f.volume) AS final
    FROM lags g JOIN latest f ON f.day = g.day
    LEFT JOIN seen s ON s.day = g.day AND s.run_lag = g.run_lag AND s.ticker IS NOT DISTINCT FROM f.ticker
    GROUP BY g.day, g.run_lag
)
SELECT day AS date, run_lag, tickers, landed, final
FROM counts
QUALIFY run_lag = 0
     OR landed <> lag(landed) OVER (PARTITION BY day ORDER BY run_lag)
     OR final <> lag(final) OVER (PARTITION BY day ORDER BY run_lag)
