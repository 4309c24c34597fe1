-- Totals per campaign for every combination of four dimensions (DuckDB dialect).
SELECT campaign_id,
       concat_ws(',', CASE WHEN grouping(line_item_id) = 0 THEN 'line_item_id' END,
                      CASE WHEN grouping(placement_type) = 0 THEN 'placement_type' END,
                      CASE WHEN grouping(device_type) = 0 THEN 'device_type' END,
                      CASE WHEN grouping(geo_country) = 0 THEN 'geo_country' END) AS dimensions,
       coalesce(line_item_id, '') AS line_item_id, coalesce(placement_type, '') AS placement_type,
       coalesce(device_type, '') AS device_type, coalesce(geo_country, '') AS geo_country,
       CAST(sum(is_impression) AS BIGINT) AS impressions, CAST(sum(is_click) AS BIGINT) AS clicks,
       CAST(sum(is_win) AS BIGINT) AS wins, CAST(sum(is_conversion) AS BIGINT) AS conversions,
       CAST(sum(CAST(printf('%.6f', revenue_usd) AS DECIMAL(28, 6))) AS DECIMAL(28, 6)) AS spend_usd
FROM landed_events
GROUP BY campaign_id, CUBE (line_item_id, placement_type, device_type, geo_country)
