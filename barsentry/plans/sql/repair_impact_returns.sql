-- needs: validate_spot
-- Large moves before and after repair, and repaired rows, per symbol.
WITH b AS (
    SELECT symbol, coalesce(abs((CASE WHEN lag(close) OVER w = 0 AND close = 0 THEN NULL
                                      ELSE close / lag(close) OVER w END) - 1) > 0.01, false) AS mv
    FROM spot_bars WINDOW w AS (PARTITION BY symbol ORDER BY src_file, line_no)
),
a AS (
    SELECT symbol, coalesce(abs((CASE WHEN lag(close) OVER w = 0 AND close = 0 THEN NULL
                                      ELSE close / lag(close) OVER w END) - 1) > 0.01, false) AS mv,
        (anomaly_code & 16) <> 0 OR (anomaly_code & 16384) <> 0 AS rep
    FROM validate_spot WINDOW w AS (PARTITION BY symbol ORDER BY src_file, line_no)
),
x AS (SELECT symbol, count(*) AS rows, count(*) FILTER (WHERE mv) AS moves_before FROM b GROUP BY symbol),
y AS (SELECT symbol, count(*) FILTER (WHERE mv) AS moves_after, count(*) FILTER (WHERE rep) AS repaired
      FROM a GROUP BY symbol)
SELECT x.symbol, rows, moves_before, moves_after, repaired FROM x JOIN y ON x.symbol = y.symbol
