-- One row per minute of every trading session, both ends included.
SELECT date, unnest(generate_series(strptime(CAST(date AS VARCHAR) || ' ' || session_start, '%Y-%m-%d %H:%M'),
                                    strptime(CAST(date AS VARCHAR) || ' ' || session_end, '%Y-%m-%d %H:%M'),
                                    INTERVAL 1 MINUTE)) AS minute_ts
FROM trading_calendar
WHERE is_trading_day AND session_start IS NOT NULL AND session_end IS NOT NULL
