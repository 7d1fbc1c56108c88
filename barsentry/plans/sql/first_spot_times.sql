-- The first 100 distinct spot bar times per symbol.
SELECT symbol, CAST(rk AS INTEGER) AS rank, timestamp FROM (
    SELECT symbol, timestamp, row_number() OVER (PARTITION BY symbol ORDER BY timestamp) AS rk
    FROM (SELECT DISTINCT symbol, timestamp FROM spot_bars)) WHERE rk <= 100
