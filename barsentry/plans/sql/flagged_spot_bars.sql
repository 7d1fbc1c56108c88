-- needs: validate_spot
-- Flagged spot bars with their anomaly labels joined by commas, in bit order.
WITH bits(bit, label) AS (
    VALUES (1, 'backward_time'), (2, 'duplicate_time'), (4, 'gap_before'), (8, 'ohlc_violation'),
           (16, 'spike_smoothed'), (32, 'wide_calendar_spread'), (64, 'stale_price'),
           (256, 'parity_spot'), (512, 'parity_futures'), (2048, 'delta_spot'), (16384, 'misplaced_filled')
)
SELECT v.*, (SELECT string_agg(label, ',' ORDER BY bit) FROM bits WHERE (v.anomaly_code & bit) <> 0) AS anomalies
FROM validate_spot v WHERE anomaly_code > 0
