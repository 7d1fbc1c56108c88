-- needs: parity_residuals
-- One finding per blamed market, symbol and minute.
SELECT finding, symbol, timestamp, v.c AS close, v.f AS near_month_close, v.v AS vix_close, v.e AS e_sf
FROM (
    SELECT 'spot' AS finding, symbol, timestamp,
        min({'c': spot_close, 'f': near_month_close, 'v': vix_close, 'e': e_sf}) AS v
    FROM parity_residuals WHERE blame_spot GROUP BY symbol, timestamp
    UNION ALL
    SELECT 'futures' AS finding, symbol, timestamp,
        min({'c': spot_close, 'f': near_month_close, 'v': vix_close, 'e': e_sf}) AS v
    FROM parity_residuals WHERE blame_futures GROUP BY symbol, timestamp
)
