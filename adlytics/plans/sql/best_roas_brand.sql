SELECT brand, total_spend, total_conversion_value, CASE WHEN total_spend <> 0 THEN total_conversion_value / total_spend END AS roas
FROM (SELECT brand, sum(spend_inr) AS total_spend, sum(conversion_value_inr) AS total_conversion_value FROM ad_detail GROUP BY brand)
ORDER BY roas DESC NULLS LAST, brand LIMIT 1
