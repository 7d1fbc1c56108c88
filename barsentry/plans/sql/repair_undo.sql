-- needs: spot_store, futures_store, spot_repair_steps, futures_repair_steps
-- The prices of the feeds, line for line, with the stored findings other than repairs.
WITH s AS (SELECT DISTINCT symbol, timestamp, anomaly_code & 16128 AS cross_bits FROM spot_store),
f AS (SELECT DISTINCT symbol, timestamp, anomaly_code & 16128 AS cross_bits FROM futures_store)
SELECT 'spot' AS dataset, symbol, timestamp, NULL AS contract_type, CAST(NULL AS DATE) AS expiry,
    CAST(in_open AS FLOAT) AS open, CAST(in_high AS FLOAT) AS high, CAST(in_low AS FLOAT) AS low,
    CAST(in_close AS FLOAT) AS close, volume, CAST(m0 | cross_bits AS INTEGER) AS anomaly_code,
    CAST(timestamp AS DATE) AS trade_date
FROM spot_repair_steps JOIN s USING (symbol, timestamp)
UNION ALL
SELECT 'futures', symbol, timestamp, 'near', near_month_expiry, CAST(in_no AS FLOAT), CAST(in_nh AS FLOAT),
    CAST(in_nl AS FLOAT), CAST(in_nc AS FLOAT), near_month_volume, CAST(m0 | cross_bits AS INTEGER), CAST(timestamp AS DATE)
FROM futures_repair_steps JOIN f USING (symbol, timestamp)
UNION ALL
SELECT 'futures', symbol, timestamp, 'mid', mid_month_expiry, CAST(in_mo AS FLOAT), CAST(in_mh AS FLOAT),
    CAST(in_ml AS FLOAT), CAST(in_mc AS FLOAT), mid_month_volume, CAST(m0 | cross_bits AS INTEGER), CAST(timestamp AS DATE)
FROM futures_repair_steps JOIN f USING (symbol, timestamp)
