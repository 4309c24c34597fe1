-- Compaction changes no row: the fact table as it is (DuckDB dialect).
SELECT * FROM landed_events
