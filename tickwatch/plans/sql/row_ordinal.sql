-- 0-based position of each bar within its (market, ticker), by date then prices.
SELECT market, ticker, date, close,
       row_number() OVER (
           PARTITION BY market, ticker
           ORDER BY date NULLS FIRST, close NULLS FIRST, open NULLS FIRST, high NULLS FIRST,
                    low NULLS FIRST, volume NULLS FIRST
       ) - 1 AS ordinal
FROM daily_bars
