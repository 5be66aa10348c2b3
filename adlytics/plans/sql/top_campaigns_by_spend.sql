SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, campaign_name) AS INTEGER) AS rank, campaign_name, total_spend, total_conversions,
  CASE WHEN total_spend <> 0 THEN v / total_spend ELSE 0.0 END AS roas
FROM (SELECT campaign_name, sum(spend_inr) AS total_spend, sum(purchases) AS total_conversions, sum(conversion_value_inr) AS v FROM ad_detail GROUP BY campaign_name)
ORDER BY total_spend DESC, campaign_name LIMIT 5
