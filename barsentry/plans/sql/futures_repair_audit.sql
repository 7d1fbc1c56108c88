-- needs: futures_repair_steps
-- Leg prices replaced by futures repair, one row per leg and capture.
WITH c AS (
    SELECT symbol, timestamp, near_month_expiry, mid_month_expiry, near_month_volume, mid_month_volume,
        in_no AS no, in_nh AS nh, in_nl AS nl, in_nc AS nc, in_mo AS mo, in_mh AS mh, in_ml AS ml, in_mc AS mc,
        m0 AS code, 'misplaced_filled' AS reason
    FROM futures_repair_steps WHERE misplaced
    UNION ALL
    SELECT symbol, timestamp, near_month_expiry, mid_month_expiry, near_month_volume, mid_month_volume,
        no, nh, nl, nc, mo, mh, ml, mc, m0 | (CASE WHEN misplaced THEN 16384 ELSE 0 END), 'spike_smoothed'
    FROM futures_repair_steps WHERE spike
)
SELECT symbol, timestamp, 'near' AS contract_type, near_month_expiry AS expiry, CAST(no AS FLOAT) AS open,
    CAST(nh AS FLOAT) AS high, CAST(nl AS FLOAT) AS low, CAST(nc AS FLOAT) AS close, near_month_volume AS volume,
    CAST(code AS INTEGER) AS anomaly_code, reason AS deleted_reason, CAST(timestamp AS DATE) AS trade_date
FROM c
UNION ALL
SELECT symbol, timestamp, 'mid', mid_month_expiry, CAST(mo AS FLOAT), CAST(mh AS FLOAT), CAST(ml AS FLOAT),
    CAST(mc AS FLOAT), mid_month_volume, CAST(code AS INTEGER), reason, CAST(timestamp AS DATE)
FROM c
