-- needs: spot_store, futures_store, options_store, vix_store, flow_store, spot_quarantine, futures_quarantine, options_quarantine, spot_repair_audit, futures_repair_audit
-- Rows written per store, dataset and trade date by one ingestion run.
SELECT store, dataset, trade_date, count(*) AS n FROM (
    SELECT 'main' AS store, 'spot' AS dataset, trade_date FROM spot_store
    UNION ALL SELECT 'main', 'futures', trade_date FROM futures_store
    UNION ALL SELECT 'main', 'options', trade_date FROM options_store
    UNION ALL SELECT 'main', 'vix', trade_date FROM vix_store
    UNION ALL SELECT 'main', 'fii_dii', trade_date FROM flow_store
    UNION ALL SELECT 'anomaly', 'spot', trade_date FROM spot_quarantine
    UNION ALL SELECT 'anomaly', 'futures', trade_date FROM futures_quarantine
    UNION ALL SELECT 'anomaly', 'options', trade_date FROM options_quarantine
    UNION ALL SELECT 'deleted', 'spot', trade_date FROM spot_repair_audit
    UNION ALL SELECT 'deleted', 'futures', trade_date FROM futures_repair_audit
) GROUP BY store, dataset, trade_date
