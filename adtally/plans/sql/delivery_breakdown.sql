-- KPI report of each campaign by each value of six dimensions (DuckDB dialect).
WITH rows AS (
    SELECT *, unnest([
        {'dimension': 'line_item_id', 'value': line_item_id}, {'dimension': 'creative_id', 'value': creative_id},
        {'dimension': 'publisher_domain', 'value': publisher_domain}, {'dimension': 'placement_type', 'value': placement_type},
        {'dimension': 'device_type', 'value': device_type}, {'dimension': 'geo_country', 'value': geo_country}]) AS d
    FROM landed_events
), totals AS (
    SELECT campaign_id, d.dimension AS dimension, d.value AS value,
           CAST(sum(is_impression) AS BIGINT) AS impressions, CAST(sum(is_click) AS BIGINT) AS clicks,
           CAST(sum(is_win) AS BIGINT) AS wins, CAST(sum(is_conversion) AS BIGINT) AS conversions,
           CAST(sum(CAST(printf('%.6f', revenue_usd) AS DECIMAL(20, 6))) AS DOUBLE) AS spend,
           count(*) FILTER (event_type = 'video_start') AS video_starts,
           count(*) FILTER (event_type = 'video_complete') AS video_completes,
           CAST(coalesce(sum(CAST(printf('%.6f', conversion_value_usd) AS DECIMAL(28, 6)))
                         FILTER (event_type = 'conversion'), 0) AS DECIMAL(28, 6)) AS conversion_value_usd
    FROM rows
    GROUP BY ALL
)
SELECT campaign_id, dimension, value, impressions, clicks, wins, conversions,
       CAST(printf('%.4f', spend) AS DOUBLE) AS spend_usd,
       CASE WHEN impressions = 0 THEN 0.0 ELSE CAST(printf('%.4f', clicks / impressions) AS DOUBLE) END AS ctr,
       CASE WHEN clicks = 0 THEN 0.0 ELSE CAST(printf('%.4f', conversions / clicks) AS DOUBLE) END AS cvr,
       CASE WHEN clicks = 0 THEN 0.0 ELSE CAST(printf('%.4f', spend / clicks) AS DOUBLE) END AS cpc_usd,
       CASE WHEN conversions = 0 THEN 0.0 ELSE CAST(printf('%.4f', spend / conversions) AS DOUBLE) END AS cpa_usd,
       CASE WHEN impressions = 0 THEN 0.0 ELSE CAST(printf('%.4f', wins / impressions) AS DOUBLE) END AS win_rate,
       video_starts, video_completes, conversion_value_usd
FROM totals
