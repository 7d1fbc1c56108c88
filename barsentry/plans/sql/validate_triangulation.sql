-- needs: parity_residuals, spike_classification
-- Minutes at which parity or the delta model blames spot or futures.
WITH p AS (
    SELECT symbol, timestamp, bool_or(blame_spot) AS parity_spot, bool_or(blame_futures) AS parity_futures
    FROM parity_residuals GROUP BY symbol, timestamp
),
d AS (
    SELECT DISTINCT symbol, timestamp, true AS delta_spot FROM spike_classification WHERE label = 'bad_spot'
),
j AS (
    SELECT coalesce(p.symbol, d.symbol) AS symbol, coalesce(p.timestamp, d.timestamp) AS timestamp,
        coalesce(parity_spot, false) AS parity_spot, coalesce(parity_futures, false) AS parity_futures,
        coalesce(delta_spot, false) AS delta_spot
    FROM p FULL OUTER JOIN d ON p.symbol = d.symbol AND p.timestamp = d.timestamp
)
SELECT * FROM j WHERE parity_spot OR parity_futures OR delta_spot
