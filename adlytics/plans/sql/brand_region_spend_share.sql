SELECT brand, region, total_spend,
  CASE WHEN sum(total_spend) OVER (PARTITION BY brand) <> 0 THEN total_spend / sum(total_spend) OVER (PARTITION BY brand) ELSE 0.0 END AS spend_share
FROM (SELECT brand, region, sum(spend_inr) AS total_spend FROM ad_detail GROUP BY brand, region)
