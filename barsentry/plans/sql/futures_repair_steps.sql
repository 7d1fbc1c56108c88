-- Every stage of futures validation over each symbol's whole series in
-- arrival order; rules test the near leg, repairs replace both legs.
WITH s AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY src_file, line_no) AS rn
    FROM futures_bars
),
d AS (
    SELECT *,
        lag(timestamp) OVER dw AS prev_day_ts,
        CASE WHEN near_month_close = lag(near_month_close) OVER dw AND near_month_volume > 0
             THEN 1 ELSE 0 END AS eq
    FROM s
    WINDOW dw AS (PARTITION BY symbol, CAST(timestamp AS DATE) ORDER BY rn)
),
f AS (
    SELECT *,
        sum(eq) OVER (PARTITION BY symbol, CAST(timestamp AS DATE) ORDER BY rn
                      ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS eq_run,
        lag(timestamp) OVER w AS prev_ts,
        lag(near_month_open) OVER w AS p_no, lag(near_month_high) OVER w AS p_nh,
        lag(near_month_low) OVER w AS p_nl, lag(near_month_close) OVER w AS p_nc,
        lag(mid_month_open) OVER w AS p_mo, lag(mid_month_high) OVER w AS p_mh,
        lag(mid_month_low) OVER w AS p_ml, lag(mid_month_close) OVER w AS p_mc,
        lead(near_month_close) OVER w AS n_nc,
        count(*) OVER (PARTITION BY symbol, timestamp) AS ts_rows
    FROM d
    WINDOW w AS (PARTITION BY symbol ORDER BY rn)
),
m AS (
    SELECT *,
        (CASE WHEN timestamp < prev_ts THEN 1 ELSE 0 END)
        | (CASE WHEN ts_rows > 1 THEN 2 ELSE 0 END)
        | (CASE WHEN epoch_us(timestamp) - epoch_us(prev_day_ts) > 60000000 THEN 4 ELSE 0 END)
        | (CASE WHEN near_month_low > near_month_high OR near_month_close < near_month_low
                  OR near_month_close > near_month_high
                  OR mid_month_low > mid_month_high OR mid_month_close < mid_month_low
                  OR mid_month_close > mid_month_high THEN 8 ELSE 0 END)
        | (CASE WHEN near_month_close <> 0
                 AND abs(near_month_close - mid_month_close) / near_month_close > 0.05
                THEN 32 ELSE 0 END)
        | (CASE WHEN eq_run >= 5 THEN 64 ELSE 0 END) AS m0,
        coalesce(
            (CASE WHEN p_nc = 0 AND near_month_close = 0 THEN NULL ELSE near_month_close / p_nc END) - 1 > 0.01
            AND (CASE WHEN near_month_close = 0 AND n_nc - near_month_close = 0 THEN NULL
                      ELSE (n_nc - near_month_close) / near_month_close END) < -0.01,
            false)
        OR coalesce(
            (CASE WHEN p_nc = 0 AND near_month_close = 0 THEN NULL ELSE near_month_close / p_nc END) - 1 < -0.01
            AND (CASE WHEN near_month_close = 0 AND n_nc - near_month_close = 0 THEN NULL
                      ELSE (n_nc - near_month_close) / near_month_close END) > 0.01,
            false) AS misplaced
    FROM f
),
r1 AS (
    SELECT symbol, timestamp, near_month_expiry, near_month_volume, mid_month_expiry,
        mid_month_volume, src_file, line_no, rn, m0, misplaced,
        near_month_open AS in_no, near_month_high AS in_nh, near_month_low AS in_nl, near_month_close AS in_nc,
        mid_month_open AS in_mo, mid_month_high AS in_mh, mid_month_low AS in_ml, mid_month_close AS in_mc,
        CASE WHEN misplaced THEN p_no ELSE near_month_open END AS no,
        CASE WHEN misplaced THEN p_nh ELSE near_month_high END AS nh,
        CASE WHEN misplaced THEN p_nl ELSE near_month_low END AS nl,
        CASE WHEN misplaced THEN p_nc ELSE near_month_close END AS nc,
        CASE WHEN misplaced THEN p_mo ELSE mid_month_open END AS mo,
        CASE WHEN misplaced THEN p_mh ELSE mid_month_high END AS mh,
        CASE WHEN misplaced THEN p_ml ELSE mid_month_low END AS ml,
        CASE WHEN misplaced THEN p_mc ELSE mid_month_close END AS mc
    FROM m
),
r2 AS (
    SELECT *,
        coalesce(CASE WHEN nl <> 0 THEN (nh - nl) / nl > 0.01 END, false)
        OR coalesce(abs((CASE WHEN lag(nc) OVER w = 0 AND nc = 0 THEN NULL
                              ELSE nc / lag(nc) OVER w END) - 1) > 0.01, false) AS spike,
        avg(no) OVER t AS a_no, avg(nh) OVER t AS a_nh, avg(nl) OVER t AS a_nl, avg(nc) OVER t AS a_nc,
        avg(mo) OVER t AS a_mo, avg(mh) OVER t AS a_mh, avg(ml) OVER t AS a_ml, avg(mc) OVER t AS a_mc
    FROM r1
    WINDOW w AS (PARTITION BY symbol ORDER BY rn),
           t AS (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT * FROM r2
