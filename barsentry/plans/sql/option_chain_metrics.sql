-- needs: last_spot_closes, validate_options
-- Open interest, max pain (every strike against every row) and at-the-money volatility per chain.
WITH q AS (
    SELECT DISTINCT src_file, line_no, symbol, timestamp, expiry, strike, side, coalesce(oi, 0) AS oi, iv
    FROM validate_options WHERE strike > 0 AND side IN ('CE', 'PE')
),
g AS (
    SELECT symbol, timestamp, expiry, CAST(coalesce(sum(oi) FILTER (side = 'CE'), 0) AS BIGINT) AS call_oi,
        CAST(coalesce(sum(oi) FILTER (side = 'PE'), 0) AS BIGINT) AS put_oi
    FROM q GROUP BY ALL
),
x AS (SELECT DISTINCT symbol, timestamp, expiry, strike AS x FROM q),
p AS (
    SELECT x.symbol, x.timestamp, x.expiry, x.x AS max_pain
    FROM x JOIN q ON q.symbol = x.symbol AND q.timestamp = x.timestamp AND q.expiry IS NOT DISTINCT FROM x.expiry
    GROUP BY x.symbol, x.timestamp, x.expiry, x.x
    QUALIFY row_number() OVER (
        PARTITION BY x.symbol, x.timestamp, x.expiry
        ORDER BY sum(oi * greatest(CASE WHEN side = 'CE' THEN x.x - strike ELSE strike - x.x END, 0)), x.x) = 1
),
a AS (
    SELECT x.symbol, x.timestamp, x.expiry, x.x AS atm_strike, c.close AS spot_close
    FROM x JOIN last_spot_closes c ON c.symbol = x.symbol AND c.timestamp = x.timestamp AND c.close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY x.symbol, x.timestamp, x.expiry ORDER BY abs(x.x - c.close), x.x) = 1
)
SELECT g.symbol, g.timestamp, g.expiry, call_oi, put_oi, put_oi / nullif(call_oi, 0) AS put_call_ratio, max_pain,
    spot_close, atm_strike,
    (SELECT avg(iv) FROM q WHERE q.symbol = g.symbol AND q.timestamp = g.timestamp AND q.expiry IS NOT DISTINCT FROM g.expiry
        AND q.strike = a.atm_strike AND iv > 0 AND NOT isnan(iv)) AS atm_iv
FROM g
JOIN p ON p.symbol = g.symbol AND p.timestamp = g.timestamp AND p.expiry IS NOT DISTINCT FROM g.expiry
LEFT JOIN a ON a.symbol = g.symbol AND a.timestamp = g.timestamp AND a.expiry IS NOT DISTINCT FROM g.expiry
