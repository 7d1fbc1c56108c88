-- needs: validate_options
-- Every call paired with every put of the same symbol, time, strike and expiry.
SELECT c.symbol, c.timestamp, c.expiry, c.strike, c.close AS close_ce, p.close AS close_pe,
    c.close - p.close AS syn
FROM validate_options c
JOIN validate_options p
  ON c.symbol = p.symbol AND c.timestamp = p.timestamp AND c.strike = p.strike AND c.expiry = p.expiry
WHERE c.side = 'CE' AND p.side = 'PE'
