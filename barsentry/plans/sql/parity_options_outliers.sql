-- needs: parity_residuals
-- Strikes that break parity while spot and futures agree.
SELECT symbol, timestamp, expiry, strike, close_ce, close_pe, vix_close, e_fo
FROM parity_residuals
WHERE coalesce(abs(e_sf) <= 0.1 * t_sf AND 0.2 * abs(e_so) > t_opt AND 0.14 * abs(e_fo) > t_opt, false)
