-- The ten creatives with the most clicks in each campaign (DuckDB dialect).
WITH counted AS (
    SELECT campaign_id, creative_id, count(*) AS clicks
    FROM landed_events
    WHERE event_type = 'click' AND creative_id <> ''
    GROUP BY campaign_id, creative_id
)
SELECT campaign_id, CAST(row_number() OVER (PARTITION BY campaign_id ORDER BY clicks DESC, creative_id) AS INTEGER) AS position,
       creative_id, clicks
FROM counted
QUALIFY position <= 10
