-- needs: spot_repair_steps
-- Prices replaced by spot repair: misplaced rows with input prices, spikes with step-one prices.
SELECT symbol, timestamp, CAST(in_open AS FLOAT) AS open, CAST(in_high AS FLOAT) AS high,
    CAST(in_low AS FLOAT) AS low, CAST(in_close AS FLOAT) AS close, volume, CAST(m0 AS INTEGER) AS anomaly_code,
    'misplaced_filled' AS deleted_reason, CAST(timestamp AS DATE) AS trade_date
FROM spot_repair_steps WHERE misplaced
UNION ALL
SELECT symbol, timestamp, CAST(open AS FLOAT), CAST(high AS FLOAT), CAST(low AS FLOAT), CAST(close AS FLOAT),
    volume, CAST(m0 | (CASE WHEN misplaced THEN 16384 ELSE 0 END) AS INTEGER), 'spike_smoothed',
    CAST(timestamp AS DATE)
FROM spot_repair_steps WHERE spike
