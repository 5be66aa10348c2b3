SELECT campaign_name, total_spend, total_clicks, CASE WHEN total_clicks <> 0 THEN total_spend / total_clicks END AS cpc
FROM (SELECT campaign_name, sum(spend_inr) AS total_spend, sum(clicks) AS total_clicks FROM ad_detail WHERE year = 2026 AND month = 1 GROUP BY campaign_name)
ORDER BY cpc DESC NULLS LAST, campaign_name LIMIT 1
