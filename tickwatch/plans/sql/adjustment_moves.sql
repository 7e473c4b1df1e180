-- Changes of closes and of adjusted closes that are at least a point apart.
WITH us AS (
    SELECT 'eua' AS market, ticker, CAST(date AS DATE) AS date,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close
    FROM us_quotes
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) = 1
), br AS (
    SELECT 'brasil' AS market, ticker, CAST(epoch_ms(date * 1000) AS DATE) AS date,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(adjustedClose) THEN NULL ELSE adjustedClose END AS adj_close
    FROM br_quotes
), bars AS (
    SELECT * FROM us
    UNION ALL
    (SELECT * FROM br
     QUALIFY row_number() OVER (PARTITION BY ticker, date
                                ORDER BY close DESC NULLS LAST, adj_close DESC NULLS LAST) = 1)
), before AS (
    SELECT *, lag(close) OVER series AS old, lag(adj_close) OVER series AS adj_old
    FROM bars
    WINDOW series AS (PARTITION BY market, ticker ORDER BY date)
), changes AS (
    SELECT market, ticker, date,
           round(printf('%.14e', (close - old) / nullif(old, 0) * 100)::DECIMAL(38,18), 2) AS raw,
           round(printf('%.14e', (adj_close - adj_old) / nullif(adj_old, 0) * 100)::DECIMAL(38,18), 2) AS adjusted
    FROM before
    WHERE close IS NOT NULL AND old <> 0 AND adj_close IS NOT NULL AND adj_old <> 0
)
SELECT market, ticker, date, raw::DOUBLE AS raw_pct, adjusted::DOUBLE AS adjusted_pct,
       (raw - adjusted)::DOUBLE AS adjustment_pct
FROM changes
WHERE abs(raw - adjusted) >= 1
