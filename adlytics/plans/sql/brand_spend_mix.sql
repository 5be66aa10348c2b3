SELECT brand, sum(spend_inr) AS total_spend FROM ad_detail GROUP BY brand
