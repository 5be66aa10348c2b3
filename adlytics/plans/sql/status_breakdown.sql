SELECT status, sum(spend_inr) AS total_spend, sum(conversion_value_inr) AS total_conversion_value FROM ad_detail GROUP BY status
