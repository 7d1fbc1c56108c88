-- Frozen bars (open = high and low = close) per symbol in spot and near futures.
SELECT 'spot' AS feed, symbol, count(*) AS rows, count(*) FILTER (WHERE open = high AND low = close) AS frozen,
    count(*) FILTER (WHERE open = high AND low = close) / count(*) AS share
FROM spot_bars GROUP BY symbol
UNION ALL
SELECT 'futures', symbol, count(*),
    count(*) FILTER (WHERE near_month_open = near_month_high AND near_month_low = near_month_close),
    count(*) FILTER (WHERE near_month_open = near_month_high AND near_month_low = near_month_close) / count(*)
FROM futures_bars GROUP BY symbol
