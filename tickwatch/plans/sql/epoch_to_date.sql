-- UTC calendar date of each Brazilian bar's epoch seconds.
SELECT ticker, index, date, CAST(epoch_ms(date * 1000) AS DATE) AS trade_date
FROM br_quotes
