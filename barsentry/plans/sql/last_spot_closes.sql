-- needs: spot_repair_steps
-- The repaired close of each symbol's last spot row to arrive at each time.
SELECT symbol, timestamp, CAST(CASE WHEN spike THEN a_close ELSE close END AS DOUBLE) AS close FROM spot_repair_steps
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY rn DESC) = 1
