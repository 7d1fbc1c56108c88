-- needs: return_matrix
-- Bars whose one-bar absolute return is above 1%.
SELECT symbol, timestamp, src_file, line_no, close, ret_1b FROM return_matrix WHERE ret_1b > 0.01
