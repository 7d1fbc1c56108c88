-- needs: spot_repair_steps
-- Validated and repaired spot bars, one row per input row.
SELECT symbol, timestamp,
    CAST(CASE WHEN spike THEN a_open ELSE open END AS DOUBLE) AS open,
    CAST(CASE WHEN spike THEN a_high ELSE high END AS DOUBLE) AS high,
    CAST(CASE WHEN spike THEN a_low ELSE low END AS DOUBLE) AS low,
    CAST(CASE WHEN spike THEN a_close ELSE close END AS DOUBLE) AS close,
    volume, src_file, line_no,
    CAST(m0 | (CASE WHEN misplaced THEN 16384 ELSE 0 END) | (CASE WHEN spike THEN 16 ELSE 0 END) AS INTEGER)
        AS anomaly_code
FROM spot_repair_steps
