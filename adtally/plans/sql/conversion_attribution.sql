-- Conversions credited to the latest earlier click of the same user and campaign (DuckDB dialect).
WITH facts AS (
    SELECT row_number() OVER () AS id, * FROM landed_events
), matched AS (
    SELECT c.id, any_value(c.campaign_id) AS campaign_id, any_value(c.conversion_value_usd) AS value,
           first(k.creative_id ORDER BY k.event_time DESC NULLS LAST, k.creative_id) AS creative_id
    FROM facts c LEFT JOIN facts k
      ON k.event_type = 'click' AND k.user_id <> '' AND k.user_id = c.user_id
     AND k.campaign_id = c.campaign_id AND k.event_time <= c.event_time
    WHERE c.event_type = 'conversion'
    GROUP BY c.id
)
SELECT campaign_id, coalesce(creative_id, '') AS creative_id, creative_id IS NOT NULL AS credited,
       count(*) AS conversions,
       CAST(sum(CAST(printf('%.6f', value) AS DECIMAL(28, 6))) AS DECIMAL(28, 6)) AS conversion_value_usd
FROM matched
GROUP BY ALL
