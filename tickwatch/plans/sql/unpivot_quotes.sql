-- One row per panel row and symbol column, null structs kept.
SELECT panel_id, date, replace(upper(col), '_', '-') AS ticker,
       bar.close AS close, bar.high AS high, bar.low AS low, bar.open AS open,
       bar.volume AS volume, bar.adj_close AS adj_close
FROM us_panels
UNPIVOT INCLUDE NULLS (bar FOR col IN (COLUMNS(* EXCLUDE (panel_id, date))))
