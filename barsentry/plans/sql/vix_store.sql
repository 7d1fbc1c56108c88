-- The volatility-index store.
SELECT timestamp, CAST(vix_close AS FLOAT) AS vix_close, CAST(timestamp AS DATE) AS trade_date FROM vix_ticks
