-- needs: ingest_warehouse
-- The stores after this run hold exactly what one full ingestion writes.
SELECT * FROM ingest_warehouse
