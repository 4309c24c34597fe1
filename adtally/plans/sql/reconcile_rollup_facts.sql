-- Days, campaigns and measures where the stored rollup and the facts differ (DuckDB dialect).
WITH f AS (
    SELECT event_date, campaign_id,
           CAST(sum(is_impression) AS DECIMAL(28, 6)) AS impressions,
           CAST(sum(is_click) AS DECIMAL(28, 6)) AS clicks,
           CAST(sum(is_win) AS DECIMAL(28, 6)) AS wins,
           CAST(sum(is_conversion) AS DECIMAL(28, 6)) AS conversions,
           CAST(sum(CAST(printf('%.6f', revenue_usd) AS DECIMAL(20, 6))) AS DECIMAL(28, 6)) AS spend_usd
    FROM landed_events GROUP BY event_date, campaign_id
), r AS (
    SELECT event_date, campaign_id,
           CAST(sum(impressions) AS DECIMAL(28, 6)) AS impressions,
           CAST(sum(clicks) AS DECIMAL(28, 6)) AS clicks,
           CAST(sum(wins) AS DECIMAL(28, 6)) AS wins,
           CAST(sum(conversions) AS DECIMAL(28, 6)) AS conversions,
           CAST(sum(spend_usd) AS DECIMAL(28, 6)) AS spend_usd
    FROM rollup_partials GROUP BY event_date, campaign_id
), j AS (
    SELECT coalesce(f.event_date, r.event_date) AS event_date,
           coalesce(f.campaign_id, r.campaign_id) AS campaign_id,
           f.impressions AS fi, r.impressions AS ri, f.clicks AS fc, r.clicks AS rc,
           f.wins AS fw, r.wins AS rw, f.conversions AS fv, r.conversions AS rv,
           f.spend_usd AS fs, r.spend_usd AS rs
    FROM f FULL OUTER JOIN r ON f.event_date = r.event_date AND f.campaign_id = r.campaign_id
), m AS (
    SELECT event_date, campaign_id, 'impressions' AS measure, coalesce(fi, 0) AS facts_value, coalesce(ri, 0) AS rollup_value FROM j
    UNION ALL SELECT event_date, campaign_id, 'clicks', coalesce(fc, 0), coalesce(rc, 0) FROM j
    UNION ALL SELECT event_date, campaign_id, 'wins', coalesce(fw, 0), coalesce(rw, 0) FROM j
    UNION ALL SELECT event_date, campaign_id, 'conversions', coalesce(fv, 0), coalesce(rv, 0) FROM j
    UNION ALL SELECT event_date, campaign_id, 'spend_usd', coalesce(fs, 0), coalesce(rs, 0) FROM j
)
SELECT event_date, campaign_id, measure,
       CAST(facts_value AS DECIMAL(28, 6)) AS facts_value,
       CAST(rollup_value AS DECIMAL(28, 6)) AS rollup_value
FROM m
WHERE facts_value <> rollup_value
