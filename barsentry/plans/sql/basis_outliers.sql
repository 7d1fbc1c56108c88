-- Minutes whose futures-spot basis exceeds the symbol's mean plus three std.
WITH p AS (
    SELECT s.symbol, s.timestamp, s.close, f.near_month_close, f.near_month_close - s.close AS basis
    FROM spot_bars s JOIN futures_bars f ON s.symbol = f.symbol AND s.timestamp = f.timestamp
),
st AS (SELECT symbol, avg(basis) AS m, stddev_samp(basis) AS sd FROM p GROUP BY symbol)
SELECT p.symbol, p.timestamp, p.close, p.near_month_close, p.basis
FROM p JOIN st ON p.symbol = st.symbol
WHERE coalesce(abs(p.basis) > st.m + 3 * st.sd, false)
