-- needs: missing_candles, return_matrix
-- Per-symbol quality counts of raw spot and futures bars.
WITH mc AS (SELECT feed, symbol, count(*) AS n FROM missing_candles GROUP BY feed, symbol),
sp AS (
    SELECT symbol, count(*) FILTER (WHERE low > high OR close < low OR close > high OR open < low OR open > high
                                    OR low <= 0) AS ohlc
    FROM spot_bars GROUP BY symbol
),
mv AS (SELECT symbol, count(*) FILTER (WHERE ret_1b > 0.01) AS mv FROM return_matrix GROUP BY symbol),
fw AS (
    SELECT symbol, count(*) FILTER (WHERE near_month_close <> 0
                                    AND abs(near_month_close - mid_month_close) / near_month_close > 0.05) AS ws
    FROM futures_bars GROUP BY symbol
),
e AS (
    SELECT symbol, timestamp, src_file, line_no,
        CASE WHEN near_month_close = lag(near_month_close) OVER dw AND near_month_volume > 0 THEN 1 ELSE 0 END AS eq
    FROM futures_bars
    WINDOW dw AS (PARTITION BY symbol, CAST(timestamp AS DATE) ORDER BY timestamp, src_file, line_no)
),
st AS (
    SELECT symbol, count(*) FILTER (WHERE r >= 5) AS sw FROM (
        SELECT symbol, sum(eq) OVER (PARTITION BY symbol, CAST(timestamp AS DATE)
                                     ORDER BY timestamp, src_file, line_no
                                     ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS r
        FROM e) GROUP BY symbol
)
SELECT sp.symbol, 'spot' AS feed, coalesce(mc.n, 0) AS missing_candles, sp.ohlc AS ohlc_violations,
    mv.mv AS moves_1pct, CAST(NULL AS BIGINT) AS wide_spreads, CAST(NULL AS BIGINT) AS stale_windows
FROM sp LEFT JOIN mv ON sp.symbol = mv.symbol LEFT JOIN mc ON mc.feed = 'spot' AND mc.symbol = sp.symbol
UNION ALL
SELECT fw.symbol, 'futures', coalesce(mc.n, 0), NULL, NULL, fw.ws, st.sw
FROM fw LEFT JOIN st ON fw.symbol = st.symbol LEFT JOIN mc ON mc.feed = 'futures' AND mc.symbol = fw.symbol
