-- br_quotes with the market label 'brasil'.
SELECT index, date, open, high, low, close, volume, adjustedClose, ticker, 'brasil' AS market FROM br_quotes
