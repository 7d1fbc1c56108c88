-- needs: validate_options
-- Strike groups of a snapshot without exactly two rows.
SELECT symbol, timestamp, expiry, strike, count(*) AS n FROM validate_options
GROUP BY symbol, timestamp, expiry, strike HAVING count(*) <> 2
