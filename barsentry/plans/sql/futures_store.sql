-- needs: cross_checked_futures
-- The main futures store: one row per leg, prices as FLOAT.
SELECT symbol, timestamp, 'near' AS contract_type, near_month_expiry AS expiry,
    CAST(near_month_open AS FLOAT) AS open, CAST(near_month_high AS FLOAT) AS high,
    CAST(near_month_low AS FLOAT) AS low, CAST(near_month_close AS FLOAT) AS close,
    near_month_volume AS volume, anomaly_code, CAST(timestamp AS DATE) AS trade_date
FROM cross_checked_futures
UNION ALL
SELECT symbol, timestamp, 'mid', mid_month_expiry,
    CAST(mid_month_open AS FLOAT), CAST(mid_month_high AS FLOAT),
    CAST(mid_month_low AS FLOAT), CAST(mid_month_close AS FLOAT),
    mid_month_volume, anomaly_code, CAST(timestamp AS DATE)
FROM cross_checked_futures
