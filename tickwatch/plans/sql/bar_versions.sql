-- Runs of equal landings per bar; the first of each run is a version.
WITH landings AS (
    SELECT DISTINCT ticker, date, fetched_at, volume,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close
    FROM us_quotes
), changed AS (
    SELECT * FROM landings
    WINDOW bar AS (PARTITION BY ticker, date ORDER BY fetched_at)
    QUALIFY row_number() OVER bar = 1
         OR close IS DISTINCT FROM lag(close) OVER bar
         OR high IS DISTINCT FROM lag(high) OVER bar
         OR low IS DISTINCT FROM lag(low) OVER bar
         OR open IS DISTINCT FROM lag(open) OVER bar
         OR volume IS DISTINCT FROM lag(volume) OVER bar
         OR adj_close IS DISTINCT FROM lag(adj_close) OVER bar
)
SELECT ticker, date, row_number() OVER bar AS version, close, high, low, open, volume, adj_close,
       fetched_at AS valid_from, lead(fetched_at) OVER bar AS valid_to
FROM changed
WINDOW bar AS (PARTITION BY ticker, date ORDER BY fetched_at)
