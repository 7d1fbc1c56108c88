-- Per raw file: lines, backward jumps in line order, and repeated times.
WITH x AS (
    SELECT 'spot' AS feed, src_file, line_no, timestamp FROM spot_bars
    UNION ALL SELECT 'futures', src_file, line_no, timestamp FROM futures_bars
    UNION ALL SELECT 'options', src_file, line_no, timestamp FROM option_quotes
),
l AS (
    SELECT *, CASE WHEN timestamp < lag(timestamp) OVER (PARTITION BY src_file ORDER BY line_no) THEN 1 ELSE 0 END AS back
    FROM x
)
SELECT feed, src_file, count(*) AS lines, sum(back) = 0 AS is_sorted, CAST(sum(back) AS BIGINT) AS backward_jumps,
    CAST(CASE WHEN feed = 'options' THEN 0 ELSE count(*) - count(DISTINCT timestamp) END AS BIGINT) AS duplicates
FROM l GROUP BY feed, src_file
