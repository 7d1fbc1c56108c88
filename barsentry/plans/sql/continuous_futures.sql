-- needs: validate_futures
-- Near-leg prices shifted by the roll gaps of their own and all later contracts.
WITH c AS (
    SELECT symbol, e, lead(e) OVER (PARTITION BY symbol ORDER BY e) AS next_e
    FROM (SELECT DISTINCT symbol, near_month_expiry AS e FROM futures_bars WHERE near_month_expiry IS NOT NULL)
),
last AS (
    SELECT symbol, near_month_expiry, mid_month_expiry, mid_month_close - near_month_close AS gap FROM validate_futures
    WHERE mid_month_close IS NOT NULL AND near_month_close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, near_month_expiry, mid_month_expiry
                               ORDER BY timestamp DESC, src_file DESC, line_no DESC) = 1
),
g AS (
    SELECT c.*, gap FROM c
    LEFT JOIN last l ON l.symbol = c.symbol AND l.near_month_expiry = c.e AND l.mid_month_expiry = c.next_e
),
a AS (
    SELECT g.symbol, g.e, CASE WHEN count(l.e) = count(l.gap) THEN coalesce(sum(l.gap), 0) END AS adjustment
    FROM g LEFT JOIN g l ON l.symbol = g.symbol AND l.e >= g.e AND l.next_e IS NOT NULL
    GROUP BY g.symbol, g.e
)
SELECT v.symbol, timestamp, near_month_expiry AS expiry, adjustment, near_month_open + adjustment AS open,
    near_month_high + adjustment AS high, near_month_low + adjustment AS low, near_month_close + adjustment AS close,
    near_month_volume AS volume
FROM validate_futures v LEFT JOIN a ON a.symbol = v.symbol AND a.e = v.near_month_expiry
