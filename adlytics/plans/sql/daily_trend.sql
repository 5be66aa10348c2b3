SELECT date_id, sum(spend_inr) AS total_spend, sum(purchases) AS total_conversions FROM ad_detail GROUP BY date_id
