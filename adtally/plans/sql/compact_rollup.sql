-- Rollup partial rows folded into one row per day and campaign (DuckDB dialect).
SELECT event_date, campaign_id,
       CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(wins) AS BIGINT) AS wins,
       CAST(sum(conversions) AS BIGINT) AS conversions,
       CAST(sum(spend_usd) AS DECIMAL(28, 6)) AS spend_usd
FROM rollup_partials
GROUP BY event_date, campaign_id
