-- Count, median, P99 and total of served latency per endpoint.
SELECT endpoint, count(*) AS n, round(quantile_cont(latency_ms, 0.5), 3) AS median_ms,
    round(quantile_cont(latency_ms, 0.99), 3) AS p99_ms, round(sum(latency_ms), 3) AS total_ms
FROM lookup_requests WHERE latency_ms IS NOT NULL GROUP BY endpoint
