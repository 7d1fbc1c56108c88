-- Option bars priced below 98% of intrinsic value against spot.
WITH j AS (
    SELECT o.symbol, o.timestamp, o.strike, o.side, o.close, s.close AS spot_close,
        CASE WHEN s.close IS NULL THEN NULL
             WHEN o.side = 'CE' THEN greatest(s.close - o.strike, 0.0)
             ELSE greatest(o.strike - s.close, 0.0) END AS intrinsic
    FROM option_quotes o JOIN spot_bars s ON o.symbol = s.symbol AND o.timestamp = s.timestamp
)
SELECT symbol, timestamp, strike, side, close, spot_close, CAST(intrinsic AS DOUBLE) AS intrinsic
FROM j WHERE coalesce(close < 0.98 * intrinsic, false)
