SELECT CASE WHEN c <> 0 THEN p / c ELSE 0.0 END AS conversion_rate, CASE WHEN i <> 0 THEN s * 1000 / i ELSE 0.0 END AS cpm,
  CASE WHEN i <> 0 THEN c / i ELSE 0.0 END AS ctr
FROM (SELECT sum(purchases) AS p, sum(clicks) AS c, sum(impressions) AS i, sum(spend_inr) AS s FROM ad_detail)
