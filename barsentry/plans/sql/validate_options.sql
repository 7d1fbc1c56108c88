-- Option bars with expiry from the chain file name and the range-check bit.
SELECT symbol, timestamp, strike, side, open, high, low, close, volume, oi, iv,
    CAST(try_strptime(regexp_replace(regexp_extract(regexp_extract(src_file, '([^/]*)$', 1), '^[^_]*_(.*)$', 1),
                                     '\.csv$', ''), '%Y-%m-%d') AS DATE) AS expiry,
    src_file, line_no,
    CAST(CASE WHEN low > high OR close < low OR close > high THEN 8 ELSE 0 END AS INTEGER) AS anomaly_code
FROM option_quotes
