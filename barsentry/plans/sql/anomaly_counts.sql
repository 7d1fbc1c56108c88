-- needs: anomaly_report
-- Findings per source table.
SELECT source_table, count(*) AS n FROM anomaly_report GROUP BY source_table
