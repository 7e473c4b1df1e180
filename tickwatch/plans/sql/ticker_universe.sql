-- Distinct (market, symbol) over all watchlists; entries trimmed and upper-cased.
SELECT DISTINCT market, symbol
FROM (
    SELECT market, upper(regexp_replace(s, '^\s+|\s+$', '', 'g')) AS symbol
    FROM (SELECT market, unnest(symbols) AS s FROM watchlists WHERE market IS NOT NULL)
)
WHERE symbol IS NOT NULL AND symbol <> ''
