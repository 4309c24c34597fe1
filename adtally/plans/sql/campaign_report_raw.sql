-- Per-campaign KPI report straight from the fact table, no filters (DuckDB dialect).
-- Revenue is taken as its nearest 6-place decimal and summed exactly.
WITH totals AS (
    SELECT campaign_id,
           CAST(sum(is_impression) AS BIGINT) AS impressions,
           CAST(sum(is_click) AS BIGINT) AS clicks,
           CAST(sum(is_win) AS BIGINT) AS wins,
           CAST(sum(is_conversion) AS BIGINT) AS conversions,
           CAST(sum(CAST(printf('%.6f', revenue_usd) AS DECIMAL(20, 6))) AS DOUBLE) AS spend
    FROM landed_events
    GROUP BY campaign_id
)
SELECT campaign_id, impressions, clicks, wins, conversions,
       CAST(printf('%.4f', spend) AS DOUBLE) AS spend_usd,
       CASE WHEN impressions = 0 THEN 0.0 ELSE CAST(printf('%.4f', clicks / impressions) AS DOUBLE) END AS ctr,
       CASE WHEN clicks = 0 THEN 0.0 ELSE CAST(printf('%.4f', conversions / clicks) AS DOUBLE) END AS cvr,
       CASE WHEN clicks = 0 THEN 0.0 ELSE CAST(printf('%.4f', spend / clicks) AS DOUBLE) END AS cpc_usd,
       CASE WHEN conversions = 0 THEN 0.0 ELSE CAST(printf('%.4f', spend / conversions) AS DOUBLE) END AS cpa_usd,
       CASE WHEN impressions = 0 THEN 0.0 ELSE CAST(printf('%.4f', wins / impressions) AS DOUBLE) END AS win_rate
FROM totals
ORDER BY campaign_id
