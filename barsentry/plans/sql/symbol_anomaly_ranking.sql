-- needs: spot_store
-- The twenty symbols with the largest share of flagged spot bars.
WITH p AS (
    SELECT symbol, count(*) AS rows, count(*) FILTER (WHERE anomaly_code > 0) AS flagged,
        count(*) FILTER (WHERE anomaly_code > 0) / count(*) AS share
    FROM spot_store GROUP BY symbol
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY share DESC, symbol) AS INTEGER) AS rank, symbol, rows, flagged, share
    FROM p) WHERE rank <= 20
