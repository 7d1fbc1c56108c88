-- needs: futures_store
-- Flagged futures legs, as stored.
SELECT * FROM futures_store WHERE anomaly_code > 0
