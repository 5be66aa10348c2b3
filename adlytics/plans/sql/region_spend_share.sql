SELECT region, total_spend, CASE WHEN sum(total_spend) OVER () <> 0 THEN total_spend / sum(total_spend) OVER () ELSE 0.0 END AS spend_share
FROM (SELECT region, sum(spend_inr) AS total_spend FROM ad_detail GROUP BY region)
