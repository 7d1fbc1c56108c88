-- needs: parity_spot_futures_findings, parity_options_outliers
-- The three parity finding lists in one table.
SELECT finding, symbol, timestamp, close, near_month_close, CAST(NULL AS DATE) AS expiry,
    CAST(NULL AS BIGINT) AS strike, CAST(NULL AS DOUBLE) AS close_ce, CAST(NULL AS DOUBLE) AS close_pe,
    vix_close, e_sf, CAST(NULL AS DOUBLE) AS e_fo
FROM parity_spot_futures_findings
UNION ALL
SELECT 'options', symbol, timestamp, NULL, NULL, expiry, strike, close_ce, close_pe, vix_close, NULL, e_fo
FROM parity_options_outliers
