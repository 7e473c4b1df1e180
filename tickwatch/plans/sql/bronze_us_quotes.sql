-- Long rows of the latest wide download for the eua universe symbols that are
-- panel columns, within (as_of - 12 months, as_of]; NaN prices as null.
WITH universe AS (
    SELECT DISTINCT symbol
    FROM (
        SELECT market, upper(regexp_replace(s, '^\s+|\s+$', '', 'g')) AS symbol
        FROM (SELECT market, unnest(symbols) AS s FROM watchlists WHERE market IS NOT NULL)
    )
    WHERE symbol IS NOT NULL AND symbol <> '' AND market = 'eua'
),
bounds AS (SELECT max(date) AS as_of FROM us_panels),
best AS (
    SELECT panel_id
    FROM (SELECT panel_id, max(date) AS last_date FROM us_panels GROUP BY panel_id)
    ORDER BY last_date DESC, panel_id DESC
    LIMIT 1
),
long AS (
    SELECT date, col, bar
    FROM (SELECT * FROM us_panels WHERE panel_id = (SELECT panel_id FROM best))
    UNPIVOT INCLUDE NULLS (bar FOR col IN (COLUMNS(* EXCLUDE (panel_id, date))))
)
SELECT l.date, u.symbol AS ticker,
       CASE WHEN isnan(l.bar.close) THEN NULL ELSE l.bar.close END AS close,
       CASE WHEN isnan(l.bar.high) THEN NULL ELSE l.bar.high END AS high,
       CASE WHEN isnan(l.bar.low) THEN NULL ELSE l.bar.low END AS low,
       CASE WHEN isnan(l.bar.open) THEN NULL ELSE l.bar.open END AS open,
       l.bar.volume AS volume,
       CASE WHEN isnan(l.bar.adj_close) THEN NULL ELSE l.bar.adj_close END AS adj_close
FROM long l
JOIN universe u ON replace(lower(u.symbol), '-', '_') = l.col
CROSS JOIN bounds b
WHERE CAST(l.date AS DATE) > CAST(b.as_of AS DATE) - INTERVAL 12 MONTH
  AND CAST(l.date AS DATE) <= CAST(b.as_of AS DATE)
