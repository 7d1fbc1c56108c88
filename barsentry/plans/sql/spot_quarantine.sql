-- needs: spot_store
-- Flagged spot bars, as stored.
SELECT * FROM spot_store WHERE anomaly_code > 0
