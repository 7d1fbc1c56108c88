-- The daily institutional-flow store.
SELECT date, CAST(fii_net AS FLOAT) AS fii_net, CAST(dii_net AS FLOAT) AS dii_net, date AS trade_date
FROM flow_daily
