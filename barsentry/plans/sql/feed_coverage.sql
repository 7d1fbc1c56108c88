-- Rows and trading days per feed and symbol.
SELECT 'spot' AS feed, symbol, count(*) AS rows, count(DISTINCT CAST(timestamp AS DATE)) AS trading_days
FROM spot_bars GROUP BY symbol
UNION ALL SELECT 'futures', symbol, count(*), count(DISTINCT CAST(timestamp AS DATE)) FROM futures_bars GROUP BY symbol
UNION ALL SELECT 'options', symbol, count(*), count(DISTINCT CAST(timestamp AS DATE)) FROM option_quotes GROUP BY symbol
UNION ALL SELECT 'vix', NULL, count(*), count(DISTINCT CAST(timestamp AS DATE)) FROM vix_ticks
