-- The landing with the greatest fetched_at per (ticker, date); NaN prices as null.
SELECT ticker, date,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       volume,
       CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
       fetched_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) AS rn
    FROM us_quotes
)
WHERE rn = 1
