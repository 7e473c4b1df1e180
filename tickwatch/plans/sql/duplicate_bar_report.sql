-- Ticker-days occurring in more than one bar row.
SELECT ticker, date,
       sum(c)::BIGINT AS rows,
       count(*)::BIGINT AS distinct_rows,
       count(DISTINCT market)::BIGINT AS markets
FROM (
    SELECT index, date, open, high, low, close, volume, ticker, market, count(*) AS c
    FROM daily_bars
    GROUP BY ALL
)
GROUP BY ticker, date
HAVING sum(c) > 1
