-- br_quotes without its adjusted close.
SELECT index, date, open, high, low, close, volume, ticker FROM br_quotes
