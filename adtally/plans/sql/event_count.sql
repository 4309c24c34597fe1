-- Rows in the fact table (DuckDB dialect).
SELECT CAST(count(*) AS BIGINT) AS n_events FROM landed_events
