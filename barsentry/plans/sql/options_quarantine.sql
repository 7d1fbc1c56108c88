-- needs: options_store
-- Flagged option bars, as stored.
SELECT * FROM options_store WHERE anomaly_code > 0
