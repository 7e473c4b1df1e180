-- The rows of the second write: the 'brasil' bars.
SELECT * FROM daily_bars WHERE market = 'brasil'
