-- KPIs per day and campaign from the daily rollup, no filters (DuckDB dialect).
WITH totals AS (
    SELECT event_date, campaign_id,
           CAST(sum(impressions) AS BIGINT) AS impressions,
           CAST(sum(clicks) AS BIGINT) AS clicks,
           CAST(sum(wins) AS BIGINT) AS wins,
           CAST(sum(conversions) AS BIGINT) AS conversions,
           CAST(sum(spend_usd) AS DOUBLE) AS spend
    FROM rollup_partials
    GROUP BY event_date, campaign_id
)
SELECT event_date, campaign_id, impressions, clicks, wins, conversions,
       CAST(printf('%.4f', spend) AS DOUBLE) AS spend_usd,
       CASE WHEN impressions = 0 THEN 0.0 ELSE CAST(printf('%.4f', clicks / impressions) AS DOUBLE) END AS ctr,
       CASE WHEN clicks = 0 THEN 0.0 ELSE CAST(printf('%.4f', conversions / clicks) AS DOUBLE) END AS cvr,
       CASE WHEN clicks = 0 THEN 0.0 ELSE CAST(printf('%.4f', spend / clicks) AS DOUBLE) END AS cpc_usd,
       CASE WHEN conversions = 0 THEN 0.0 ELSE CAST(printf('%.4f', spend / conversions) AS DOUBLE) END AS cpa_usd,
       CASE WHEN impressions = 0 THEN 0.0 ELSE CAST(printf('%.4f', wins / impressions) AS DOUBLE) END AS win_rate
FROM totals
ORDER BY campaign_id, event_date
