-- Users per campaign and number of impressions seen; copies of an event id count once (DuckDB dialect).
WITH per_user AS (
    SELECT campaign_id, user_id,
           count(DISTINCT event_id) FILTER (event_id <> '') + count(*) FILTER (event_id = '') AS frequency
    FROM landed_events
    WHERE event_type = 'impression' AND user_id <> ''
    GROUP BY campaign_id, user_id
)
SELECT campaign_id, CAST(frequency AS BIGINT) AS frequency, count(*) AS users
FROM per_user
GROUP BY campaign_id, frequency
