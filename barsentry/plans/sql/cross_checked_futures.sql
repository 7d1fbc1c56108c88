-- needs: validate_futures, validate_triangulation
-- Wide validated futures bars with the parity bit of the cross-check.
SELECT f.* REPLACE (
    CAST(f.anomaly_code | (CASE WHEN t.parity_futures THEN 512 ELSE 0 END) AS INTEGER) AS anomaly_code)
FROM validate_futures f
LEFT JOIN validate_triangulation t ON f.symbol = t.symbol AND f.timestamp = t.timestamp
