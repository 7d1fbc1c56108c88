-- needs: spot_store
-- Thirty minutes of spot bars with one-step returns per feature request.
WITH r AS (
    SELECT req_id, symbol, date_trunc('second', req_ts) AS t FROM lookup_requests
    WHERE endpoint = 'features' AND req_ts IS NOT NULL
),
j AS (
    SELECT r.req_id, s.timestamp, s.close, s.volume, s.anomaly_code
    FROM r JOIN spot_store s ON s.symbol = r.symbol AND s.timestamp > r.t - INTERVAL 30 MINUTE AND s.timestamp <= r.t
)
SELECT req_id, timestamp, close, volume, anomaly_code,
    CAST((CASE WHEN lag(close) OVER w = 0 AND close = 0 THEN NULL
               ELSE CAST(close AS DOUBLE) / CAST(lag(close) OVER w AS DOUBLE) END) - 1 AS FLOAT) AS returns
FROM j WINDOW w AS (PARTITION BY req_id ORDER BY timestamp, close, volume, anomaly_code)
