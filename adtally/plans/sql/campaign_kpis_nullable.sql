-- Two-bound KPI variant over the rollup for 2026-03-01..2026-03-31: NULL on a
-- zero denominator, unrounded spend, no win rate (DuckDB dialect).
WITH totals AS (
    SELECT campaign_id,
           CAST(sum(impressions) AS BIGINT) AS impressions,
           CAST(sum(clicks) AS BIGINT) AS clicks,
           CAST(sum(conversions) AS BIGINT) AS conversions,
           CAST(sum(spend_usd) AS DOUBLE) AS spend
    FROM rollup_partials
    WHERE event_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
    GROUP BY campaign_id
)
SELECT campaign_id, impressions, clicks, spend,
       CAST(printf('%.4f', clicks / nullif(impressions, 0)) AS DOUBLE) AS ctr,
       CAST(printf('%.4f', conversions / nullif(clicks, 0)) AS DOUBLE) AS cvr,
       CAST(printf('%.4f', spend / nullif(clicks, 0)) AS DOUBLE) AS cpc,
       CAST(printf('%.4f', spend / nullif(conversions, 0)) AS DOUBLE) AS cpa
FROM totals
