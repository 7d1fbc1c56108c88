-- Every stage of spot validation over each symbol's whole series in arrival
-- order (file byte order, then line): input and step-one prices, masks, flags.
WITH s AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY src_file, line_no) AS rn
    FROM spot_bars
),
f AS (
    SELECT *,
        lag(timestamp) OVER w AS prev_ts,
        lag(open) OVER w AS p_open, lag(high) OVER w AS p_high,
        lag(low) OVER w AS p_low, lag(close) OVER w AS p_close,
        lead(close) OVER w AS n_close,
        count(*) OVER (PARTITION BY symbol, timestamp) AS ts_rows,
        lag(timestamp) OVER (PARTITION BY symbol, CAST(timestamp AS DATE) ORDER BY rn) AS prev_day_ts
    FROM s
    WINDOW w AS (PARTITION BY symbol ORDER BY rn)
),
m AS (
    SELECT *,
        (CASE WHEN timestamp < prev_ts THEN 1 ELSE 0 END)
        | (CASE WHEN ts_rows > 1 THEN 2 ELSE 0 END)
        | (CASE WHEN epoch_us(timestamp) - epoch_us(prev_day_ts) > 60000000 THEN 4 ELSE 0 END)
        | (CASE WHEN low > high OR close < low OR close > high OR open < low OR open > high
                THEN 8 ELSE 0 END) AS m0,
        coalesce(
            (CASE WHEN p_close = 0 AND close = 0 THEN NULL ELSE close / p_close END) - 1 > 0.01
            AND (CASE WHEN close = 0 AND n_close - close = 0 THEN NULL ELSE (n_close - close) / close END) < -0.01,
            false)
        OR coalesce(
            (CASE WHEN p_close = 0 AND close = 0 THEN NULL ELSE close / p_close END) - 1 < -0.01
            AND (CASE WHEN close = 0 AND n_close - close = 0 THEN NULL ELSE (n_close - close) / close END) > 0.01,
            false) AS misplaced
    FROM f
),
r1 AS (
    SELECT symbol, timestamp, volume, src_file, line_no, rn, m0, misplaced,
        open AS in_open, high AS in_high, low AS in_low, close AS in_close,
        CASE WHEN misplaced THEN p_open ELSE open END AS open,
        CASE WHEN misplaced THEN p_high ELSE high END AS high,
        CASE WHEN misplaced THEN p_low ELSE low END AS low,
        CASE WHEN misplaced THEN p_close ELSE close END AS close
    FROM m
),
r2 AS (
    SELECT *,
        coalesce(CASE WHEN low <> 0 THEN (high - low) / low > 0.01 END, false)
        OR coalesce(abs((CASE WHEN lag(close) OVER w = 0 AND close = 0 THEN NULL
                              ELSE close / lag(close) OVER w END) - 1) > 0.01, false) AS spike,
        avg(open) OVER t AS a_open, avg(high) OVER t AS a_high,
        avg(low) OVER t AS a_low, avg(close) OVER t AS a_close
    FROM r1
    WINDOW w AS (PARTITION BY symbol ORDER BY rn),
           t AS (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT * FROM r2
