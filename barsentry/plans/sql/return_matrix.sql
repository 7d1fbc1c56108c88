-- Absolute returns over 1, 2, 3 and 5 bars, each symbol in time order across days.
SELECT symbol, timestamp, src_file, line_no, close,
    abs((CASE WHEN lag(close, 1) OVER w = 0 AND close = 0 THEN NULL ELSE close / lag(close, 1) OVER w END) - 1) AS ret_1b,
    abs((CASE WHEN lag(close, 2) OVER w = 0 AND close = 0 THEN NULL ELSE close / lag(close, 2) OVER w END) - 1) AS ret_2b,
    abs((CASE WHEN lag(close, 3) OVER w = 0 AND close = 0 THEN NULL ELSE close / lag(close, 3) OVER w END) - 1) AS ret_3b,
    abs((CASE WHEN lag(close, 5) OVER w = 0 AND close = 0 THEN NULL ELSE close / lag(close, 5) OVER w END) - 1) AS ret_5b
FROM spot_bars
WINDOW w AS (PARTITION BY symbol ORDER BY timestamp, src_file, line_no)
