-- Implausible implied volatilities per symbol.
SELECT symbol, count(*) AS rows, count(*) FILTER (WHERE iv = 0) AS iv_zero,
    count(*) FILTER (WHERE iv > 1.0) AS iv_above_1, count(*) FILTER (WHERE iv <= 0 OR iv > 1.5) AS iv_out_of_range
FROM option_quotes GROUP BY symbol
