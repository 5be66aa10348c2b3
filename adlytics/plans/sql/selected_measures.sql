, rows AS (SELECT * FROM ad_detail WHERE date_id BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'),
whole AS (SELECT brand, year, month, sum(spend_inr) AS spend FROM rows GROUP BY ALL)
SELECT brand, year, month, sum(spend_inr) AS total_spend, sum(purchases) AS total_conversions,
  CASE WHEN sum(clicks) <> 0 THEN sum(spend_inr) / sum(clicks) ELSE 0.0 END AS cpc,
  CASE WHEN sum(spend_inr) <> 0 THEN sum(conversion_value_inr) / sum(spend_inr) ELSE 0.0 END AS roas,
  CASE WHEN any_value(spend) <> 0 THEN sum(spend_inr) / any_value(spend) ELSE 0.0 END AS spend_share
FROM rows JOIN whole USING (brand, year, month) WHERE region = 'India' GROUP BY brand, year, month
