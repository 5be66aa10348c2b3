SELECT CAST(row_number() OVER (ORDER BY total_conversions DESC, campaign_name) AS INTEGER) AS rank, campaign_name, total_conversions,
  CASE WHEN i <> 0 THEN c / i ELSE 0.0 END AS ctr, CASE WHEN c <> 0 THEN total_conversions / c ELSE 0.0 END AS conversion_rate
FROM (SELECT campaign_name, sum(purchases) AS total_conversions, sum(clicks) AS c, sum(impressions) AS i FROM ad_detail GROUP BY campaign_name)
ORDER BY total_conversions DESC, campaign_name LIMIT 10
