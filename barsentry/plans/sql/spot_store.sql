-- needs: validate_spot, validate_triangulation
-- The main spot store: validated rows with the cross-market bits, prices as FLOAT.
SELECT s.symbol, s.timestamp, CAST(s.open AS FLOAT) AS open, CAST(s.high AS FLOAT) AS high,
    CAST(s.low AS FLOAT) AS low, CAST(s.close AS FLOAT) AS close, s.volume,
    CAST(s.anomaly_code | (CASE WHEN t.parity_spot THEN 256 ELSE 0 END)
         | (CASE WHEN t.delta_spot THEN 2048 ELSE 0 END) AS INTEGER) AS anomaly_code,
    CAST(s.timestamp AS DATE) AS trade_date
FROM validate_spot s
LEFT JOIN validate_triangulation t ON s.symbol = t.symbol AND s.timestamp = t.timestamp
