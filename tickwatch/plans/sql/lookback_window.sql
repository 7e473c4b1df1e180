-- Rows within each market's lookback (eua 12 months, brasil 3) ending at the latest date.
WITH p AS (SELECT max(date) AS as_of FROM daily_bars)
SELECT b.index, b.date, b.open, b.high, b.low, b.close, b.volume, b.ticker, b.market
FROM daily_bars b, p
WHERE b.date <= p.as_of
  AND CASE b.market
        WHEN 'eua' THEN b.date > p.as_of - INTERVAL 12 MONTH
        WHEN 'brasil' THEN b.date > p.as_of - INTERVAL 3 MONTH
        ELSE TRUE
      END
