-- needs: validate_spot, validate_futures, synthetic_delta_median
-- Large spot moves checked against futures and options.
WITH ds AS (
    SELECT symbol, timestamp,
        close - lag(close) OVER (PARTITION BY symbol ORDER BY timestamp, src_file, line_no) AS delta_s
    FROM validate_spot
),
df AS (
    SELECT symbol, timestamp,
        near_month_close - lag(near_month_close) OVER (PARTITION BY symbol ORDER BY timestamp, src_file, line_no)
            AS delta_f
    FROM validate_futures
)
SELECT s.symbol, s.timestamp, s.delta_s, f.delta_f, o.delta_o,
    CASE WHEN coalesce(abs(delta_s - delta_f) <= 15 AND abs(delta_s - delta_o) <= 15, false) THEN 'real'
         WHEN coalesce(abs(delta_f - delta_o) <= 15 AND abs(delta_s - delta_f) > 15
                       AND abs(delta_s - delta_o) > 15, false) THEN 'bad_spot'
         ELSE 'uncertain' END AS label
FROM ds s
JOIN df f ON s.symbol = f.symbol AND s.timestamp = f.timestamp
JOIN synthetic_delta_median o ON s.symbol = o.symbol AND s.timestamp = o.timestamp
WHERE abs(s.delta_s) > 50
