SELECT region, total_spend,
  CASE WHEN sum(total_spend) OVER () <> 0 THEN total_spend / sum(total_spend) OVER () ELSE 0.0 END AS spend_share,
  total_conversions, CASE WHEN c <> 0 THEN total_spend / c ELSE 0.0 END AS cpc,
  CASE WHEN i <> 0 THEN c / i ELSE 0.0 END AS ctr, CASE WHEN total_spend <> 0 THEN v / total_spend ELSE 0.0 END AS roas
FROM (SELECT region, sum(spend_inr) AS total_spend, sum(purchases) AS total_conversions, sum(clicks) AS c, sum(impressions) AS i,
  sum(conversion_value_inr) AS v FROM ad_detail GROUP BY region)
