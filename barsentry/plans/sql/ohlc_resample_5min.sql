-- Five-minute bars per raw spot file, buckets closed and labelled on the right.
WITH b AS (
    SELECT *, make_timestamp(CAST(ceil(epoch_us(timestamp) / 300000000.0) AS BIGINT) * 300000000) AS bar_ts,
        CAST(epoch_us(timestamp) AS HUGEINT) * 10000000000 + line_no AS ord
    FROM spot_bars
),
a AS (
    SELECT symbol, src_file, bar_ts,
        arg_min(open, ord) FILTER (WHERE open IS NOT NULL) AS open,
        max(high) AS high, min(low) AS low,
        arg_max(close, ord) FILTER (WHERE close IS NOT NULL) AS close
    FROM b GROUP BY symbol, src_file, bar_ts
)
SELECT * FROM a WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
