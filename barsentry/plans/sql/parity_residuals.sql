-- needs: validate_spot, validate_futures, synthetic_futures
-- Carry and put-call parity errors at every aligned minute, with blame.
WITH j AS (
    SELECT s.symbol, s.timestamp, p.expiry, p.strike, s.close AS spot_close, f.near_month_close,
        p.close_ce, p.close_pe, v.vix_close,
        ((epoch(CAST(f.near_month_expiry AS TIMESTAMP)) + 15 * 3600 + 30 * 60)
          - epoch_us(s.timestamp) / 1e6) / (365.0 * 86400) AS t
    FROM validate_spot s
    JOIN validate_futures f ON s.symbol = f.symbol AND s.timestamp = f.timestamp
    JOIN synthetic_futures p ON s.symbol = p.symbol AND s.timestamp = p.timestamp
    JOIN vix_ticks v ON v.timestamp = s.timestamp
),
e AS (
    SELECT *,
        near_month_close - spot_close * exp((0.065 - 0.012) * t) AS e_sf,
        (close_ce - close_pe) - (near_month_close - strike) * exp(-0.065 * t) AS e_fo,
        (close_ce - close_pe) - (spot_close * exp((0.065 - 0.012) * t) - strike) * exp(-0.065 * t) AS e_so,
        20 * vix_close / 15.0 AS t_sf,
        50 * vix_close / 15.0 AS t_opt
    FROM j
)
SELECT symbol, timestamp, expiry, strike, spot_close, near_month_close, close_ce, close_pe, vix_close,
    t, e_sf, e_fo, e_so, t_sf, t_opt,
    coalesce(abs(e_fo) <= t_opt AND abs(e_sf) > t_sf AND abs(e_so) > t_opt, false) AS blame_spot,
    coalesce(abs(e_so) <= t_opt AND abs(e_sf) > t_sf AND abs(e_fo) > t_opt, false) AS blame_futures
FROM e
