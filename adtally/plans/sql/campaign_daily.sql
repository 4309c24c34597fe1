-- Daily per-campaign rollup rebuilt from the fact table, all days (DuckDB dialect).
SELECT event_date, campaign_id,
       CAST(sum(is_impression) AS BIGINT) AS impressions,
       CAST(sum(is_click) AS BIGINT) AS clicks,
       CAST(sum(is_win) AS BIGINT) AS wins,
       CAST(sum(is_conversion) AS BIGINT) AS conversions,
       CAST(sum(CAST(printf('%.6f', revenue_usd) AS DECIMAL(20, 6))) AS DECIMAL(28, 6)) AS spend_usd
FROM landed_events
GROUP BY event_date, campaign_id
