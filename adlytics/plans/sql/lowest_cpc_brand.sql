SELECT brand, total_spend, total_clicks, CASE WHEN total_clicks <> 0 THEN total_spend / total_clicks END AS cpc
FROM (SELECT brand, sum(spend_inr) AS total_spend, sum(clicks) AS total_clicks FROM ad_detail GROUP BY brand)
ORDER BY cpc ASC NULLS LAST, brand LIMIT 1
