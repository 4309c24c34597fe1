-- Events of each user in sessions separated by 30 minutes or more (DuckDB dialect).
WITH marked AS (
    SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) < INTERVAL 30 MINUTE
                   THEN 0 ELSE 1 END AS starts
    FROM landed_events WHERE user_id <> ''
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session,
           CASE WHEN event_type = 'conversion' THEN CAST(printf('%.6f', conversion_value_usd) AS DECIMAL(28, 6)) ELSE 0 END AS value
    FROM marked
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'impression') AS impressions, count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'conversion') AS conversions, count(DISTINCT campaign_id) AS campaigns,
       CAST(sum(value) AS DECIMAL(28, 6)) AS conversion_value_usd
FROM numbered
GROUP BY user_id, session
