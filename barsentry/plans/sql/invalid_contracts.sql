-- Option rows with a non-positive strike or a side other than CE or PE.
SELECT symbol, timestamp, strike, side, src_file, line_no FROM option_quotes
WHERE coalesce(strike <= 0, false) OR NOT coalesce(side IN ('CE', 'PE'), false)
