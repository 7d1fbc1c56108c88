-- needs: spot_store, cross_checked_futures, options_store
-- One row per flagged row and reported bit across the three markets.
WITH bits(bit, label) AS (
    VALUES (1, 'backward_time'), (2, 'duplicate_time'), (4, 'gap_before'), (8, 'ohlc_violation'),
           (16, 'spike_smoothed'), (32, 'wide_calendar_spread'), (64, 'stale_price'),
           (256, 'parity_spot'), (512, 'parity_futures'), (2048, 'delta_spot'), (16384, 'misplaced_filled')
),
src AS (
    SELECT symbol, timestamp, 'spot' AS source_table, anomaly_code FROM spot_store
    UNION ALL SELECT symbol, timestamp, 'futures', anomaly_code FROM cross_checked_futures
    UNION ALL SELECT symbol, timestamp, 'options', anomaly_code FROM options_store
)
SELECT symbol, timestamp, source_table, label AS anomaly_type, anomaly_code
FROM src JOIN bits ON (anomaly_code & bit) <> 0
WHERE anomaly_code > 0
