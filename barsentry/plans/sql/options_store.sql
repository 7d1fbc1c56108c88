-- needs: validate_options
-- The main options store with snapshot numbers, prices and iv as FLOAT.
SELECT symbol, timestamp, strike, side, CAST(open AS FLOAT) AS open, CAST(high AS FLOAT) AS high,
    CAST(low AS FLOAT) AS low, CAST(close AS FLOAT) AS close, volume, oi, CAST(iv AS FLOAT) AS iv,
    expiry, anomaly_code,
    CAST(dense_rank() OVER (ORDER BY CAST(timestamp AS DATE), expiry NULLS FIRST, timestamp, symbol) - 1 AS BIGINT)
        AS snapshot_id,
    CAST(timestamp AS DATE) AS trade_date, strftime(expiry, '%Y-%m-%d') AS expiry_str
FROM validate_options
