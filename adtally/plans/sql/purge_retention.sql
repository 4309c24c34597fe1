-- Facts kept by a 30-day retention as of 2026-03-31: days after 2026-03-01 (DuckDB dialect).
SELECT * FROM landed_events WHERE event_date > DATE '2026-03-01'
