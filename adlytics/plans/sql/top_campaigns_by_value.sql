SELECT CAST(row_number() OVER (ORDER BY total_conversion_value DESC, campaign_name) AS INTEGER) AS rank, campaign_name, total_conversion_value, total_spend
FROM (SELECT campaign_name, sum(conversion_value_inr) AS total_conversion_value, sum(spend_inr) AS total_spend FROM ad_detail GROUP BY campaign_name)
ORDER BY total_conversion_value DESC, campaign_name LIMIT 5
