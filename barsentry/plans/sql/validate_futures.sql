-- needs: futures_repair_steps
-- Validated and repaired wide futures bars, one row per input row.
SELECT symbol, timestamp,
    near_month_expiry,
    CAST(CASE WHEN spike THEN a_no ELSE no END AS DOUBLE) AS near_month_open,
    CAST(CASE WHEN spike THEN a_nh ELSE nh END AS DOUBLE) AS near_month_high,
    CAST(CASE WHEN spike THEN a_nl ELSE nl END AS DOUBLE) AS near_month_low,
    CAST(CASE WHEN spike THEN a_nc ELSE nc END AS DOUBLE) AS near_month_close,
    near_month_volume,
    mid_month_expiry,
    CAST(CASE WHEN spike THEN a_mo ELSE mo END AS DOUBLE) AS mid_month_open,
    CAST(CASE WHEN spike THEN a_mh ELSE mh END AS DOUBLE) AS mid_month_high,
    CAST(CASE WHEN spike THEN a_ml ELSE ml END AS DOUBLE) AS mid_month_low,
    CAST(CASE WHEN spike THEN a_mc ELSE mc END AS DOUBLE) AS mid_month_close,
    mid_month_volume, src_file, line_no,
    CAST(m0 | (CASE WHEN misplaced THEN 16384 ELSE 0 END) | (CASE WHEN spike THEN 16 ELSE 0 END) AS INTEGER)
        AS anomaly_code
FROM futures_repair_steps
