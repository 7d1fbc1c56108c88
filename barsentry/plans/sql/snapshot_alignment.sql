-- Option rows whose minute is not a multiple of five.
SELECT symbol, timestamp, strike, side, src_file, line_no FROM option_quotes WHERE minute(timestamp) % 5 <> 0
