SELECT campaign_name, total_spend, total_conversion_value, CASE WHEN total_spend <> 0 THEN total_conversion_value / total_spend END AS roas
FROM (SELECT campaign_name, sum(spend_inr) AS total_spend, sum(conversion_value_inr) AS total_conversion_value FROM ad_detail
      WHERE date_id BETWEEN DATE '2026-03-01' AND DATE '2026-03-31' GROUP BY campaign_name)
ORDER BY roas DESC NULLS LAST, campaign_name LIMIT 1
