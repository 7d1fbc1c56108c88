-- needs: spot_store, futures_store, vix_store
-- Spot, near futures and volatility values at each batch request's exact time.
SELECT r.req_id, r.req_ts AS timestamp, s.close AS spot_close, s.volume AS spot_volume,
    f.close AS near_fut_close, v.vix_close
FROM (SELECT * FROM lookup_requests WHERE endpoint = 'features_batch') r
LEFT JOIN spot_store s ON s.symbol = r.symbol AND s.timestamp = r.req_ts
LEFT JOIN (SELECT * FROM futures_store WHERE contract_type = 'near') f ON f.symbol = r.symbol AND f.timestamp = r.req_ts
LEFT JOIN vix_store v ON v.timestamp = r.req_ts
