-- needs: session_grid
-- Session minutes with no bar, per feed and symbol; futures stop before 15:30.
WITH s AS (SELECT DISTINCT symbol FROM spot_bars), f AS (SELECT DISTINCT symbol FROM futures_bars)
SELECT 'spot' AS feed, s.symbol, g.minute_ts
FROM s CROSS JOIN session_grid g
WHERE NOT EXISTS (SELECT 1 FROM spot_bars b WHERE b.symbol = s.symbol AND b.timestamp = g.minute_ts)
UNION ALL
SELECT 'futures', f.symbol, g.minute_ts
FROM f CROSS JOIN session_grid g
WHERE strftime(g.minute_ts, '%H:%M') < '15:30'
  AND NOT EXISTS (SELECT 1 FROM futures_bars b WHERE b.symbol = f.symbol AND b.timestamp = g.minute_ts)
