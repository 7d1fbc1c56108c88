-- needs: synthetic_futures
-- Median change of the synthetic future across strikes per snapshot.
SELECT symbol, timestamp, CAST(median(d) AS DOUBLE) AS delta_o
FROM (
    SELECT symbol, timestamp,
        syn - lag(syn) OVER (PARTITION BY symbol, strike, expiry
                             ORDER BY timestamp, close_ce NULLS FIRST, close_pe NULLS FIRST) AS d
    FROM synthetic_futures
)
GROUP BY symbol, timestamp
