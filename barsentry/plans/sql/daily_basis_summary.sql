-- Per symbol and day: the basis size and spread and its outlier count.
WITH p AS (
    SELECT s.symbol, s.timestamp, f.near_month_close - s.close AS basis
    FROM spot_bars s JOIN futures_bars f ON s.symbol = f.symbol AND s.timestamp = f.timestamp
),
st AS (SELECT symbol, avg(basis) AS m, stddev_samp(basis) AS sd FROM p GROUP BY symbol)
SELECT p.symbol, CAST(p.timestamp AS DATE) AS trade_date, count(*) AS pairs,
    avg(basis) AS mean_basis, stddev_samp(basis) AS std_basis,
    count(*) FILTER (WHERE coalesce(abs(p.basis) > st.m + 3 * st.sd, false)) AS outliers
FROM p JOIN st ON p.symbol = st.symbol
GROUP BY p.symbol, CAST(p.timestamp AS DATE)
