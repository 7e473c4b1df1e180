-- Latest US landing per ticker-day plus every Brazilian bar (UTC dates).
SELECT CAST(date AS DATE) AS date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       volume, ticker, 'eua' AS market
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) AS rn
    FROM us_quotes
)
WHERE rn = 1
UNION ALL
SELECT CAST(epoch_ms(date * 1000) AS DATE) AS date,
       CASE WHEN isnan(open) THEN NULL ELSE open END,
       CASE WHEN isnan(high) THEN NULL ELSE high END,
       CASE WHEN isnan(low) THEN NULL ELSE low END,
       CASE WHEN isnan(close) THEN NULL ELSE close END,
       volume, ticker, 'brasil'
FROM br_quotes
