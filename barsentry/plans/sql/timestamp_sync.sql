-- Distinct minutes per symbol in spot, in futures and in both.
WITH s AS (SELECT DISTINCT symbol, timestamp FROM spot_bars),
f AS (SELECT DISTINCT symbol, timestamp FROM futures_bars),
j AS (
    SELECT coalesce(s.symbol, f.symbol) AS symbol, s.timestamp AS st, f.timestamp AS ft
    FROM s FULL OUTER JOIN f ON s.symbol = f.symbol AND s.timestamp = f.timestamp
)
SELECT symbol, count(st) AS spot_times, count(ft) AS futures_times,
    count(*) FILTER (WHERE st IS NOT NULL AND ft IS NOT NULL) AS common, count(st) - count(ft) AS difference
FROM j GROUP BY symbol
