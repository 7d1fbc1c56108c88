-- needs: last_spot_closes, futures_repair_steps
-- Returns over five minutes ranked among the symbols of each minute, with basis and volatility index.
WITH f AS (
    SELECT symbol, timestamp, CASE WHEN spike THEN a_nc ELSE nc END AS near_month_close FROM futures_repair_steps
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY rn DESC) = 1
),
r AS (
    SELECT c.timestamp, c.symbol, c.close, c.close / nullif(b.close, 0) - 1 AS ret_5m,
        f.near_month_close / nullif(c.close, 0) - 1 AS basis,
        (SELECT max(vix_close) FROM vix_ticks v WHERE v.timestamp = c.timestamp AND NOT isnan(vix_close)) AS vix_close
    FROM last_spot_closes c
    LEFT JOIN last_spot_closes b ON b.symbol = c.symbol AND b.timestamp = c.timestamp - INTERVAL 5 MINUTE
    LEFT JOIN f ON f.symbol = c.symbol AND f.timestamp = c.timestamp
)
SELECT *, count(ret_5m) OVER t AS ranked, avg(ret_5m) OVER t AS market_ret,
    CASE WHEN ret_5m IS NOT NULL THEN rank() OVER (PARTITION BY timestamp ORDER BY ret_5m DESC NULLS LAST) END AS ret_rank
FROM r WINDOW t AS (PARTITION BY timestamp)
