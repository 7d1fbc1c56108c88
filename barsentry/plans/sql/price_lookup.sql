-- needs: spot_store, futures_store
-- Spot bar and both futures legs at each price request's whole second.
WITH r AS (
    SELECT req_id, symbol, date_trunc('second', req_ts) AS t FROM lookup_requests
    WHERE endpoint = 'price' AND req_ts IS NOT NULL
)
SELECT r.req_id, r.t AS timestamp, s.open AS spot_open, s.high AS spot_high, s.low AS spot_low,
    s.close AS spot_close, s.volume AS spot_volume, n.open AS fut_near_open, n.close AS fut_near_close,
    m.open AS fut_mid_open, m.close AS fut_mid_close
FROM r JOIN spot_store s ON s.symbol = r.symbol AND s.timestamp = r.t
LEFT JOIN futures_store n ON n.contract_type = 'near' AND n.symbol = r.symbol AND n.timestamp = r.t
LEFT JOIN futures_store m ON m.contract_type = 'mid' AND m.symbol = r.symbol AND m.timestamp = r.t
