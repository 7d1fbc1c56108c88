-- needs: return_matrix
-- Bars at or above each threshold per symbol and lookback.
WITH c(lookback, threshold) AS (
    VALUES (1, 0.01), (1, 0.005), (2, 0.01), (2, 0.005), (3, 0.01), (3, 0.005), (5, 0.01), (5, 0.005)
)
SELECT m.symbol, CAST(c.lookback AS INTEGER) AS lookback, CAST(c.threshold AS DOUBLE) AS threshold,
    count(*) FILTER (WHERE (CASE c.lookback WHEN 1 THEN ret_1b WHEN 2 THEN ret_2b WHEN 3 THEN ret_3b
                            ELSE ret_5b END) >= CAST(c.threshold AS DOUBLE)) AS n
FROM return_matrix m, c
GROUP BY m.symbol, c.lookback, c.threshold
