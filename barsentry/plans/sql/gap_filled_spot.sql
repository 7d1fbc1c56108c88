-- needs: validate_spot, missing_candles
-- Validated spot bars and one inserted bar per missing minute at the day's latest earlier close.
SELECT symbol, timestamp, open, high, low, close, volume, anomaly_code, false AS inserted FROM validate_spot
UNION ALL
SELECT symbol, minute_ts, c, c, c, c, 0, 4, true
FROM (
    SELECT m.symbol, m.minute_ts, v.close AS c
    FROM missing_candles m
    LEFT JOIN validate_spot v ON v.symbol = m.symbol AND v.timestamp < m.minute_ts AND v.close IS NOT NULL
        AND CAST(v.timestamp AS DATE) = CAST(m.minute_ts AS DATE)
    WHERE m.feed = 'spot'
    QUALIFY row_number() OVER (PARTITION BY m.symbol, m.minute_ts
                               ORDER BY v.timestamp DESC NULLS LAST, v.src_file DESC, v.line_no DESC) = 1
)
