-- needs: ohlc_resample_5min
-- Per file, the five five-minute bars with the largest absolute return.
WITH r AS (
    SELECT *, (CASE WHEN lag(close) OVER w = 0 AND close = 0 THEN NULL ELSE close / lag(close) OVER w END) - 1 AS ret
    FROM ohlc_resample_5min WINDOW w AS (PARTITION BY src_file ORDER BY bar_ts)
),
k AS (
    SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY abs(ret) DESC, bar_ts) AS rk
    FROM r WHERE ret IS NOT NULL
)
SELECT symbol, src_file, CAST(rk AS INTEGER) AS rank, bar_ts, ret, printf('%+.4f%%', ret * 100) AS ret_text
FROM k WHERE rk <= 5
