-- The bars of market 'eua'.
SELECT * FROM daily_bars WHERE market = 'eua'
