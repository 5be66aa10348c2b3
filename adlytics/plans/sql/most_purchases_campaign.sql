SELECT campaign_name, sum(purchases) AS total_purchases, sum(spend_inr) AS total_spend FROM ad_detail
WHERE year = 2026 AND month = 2 GROUP BY campaign_name ORDER BY total_purchases DESC, campaign_name LIMIT 1
