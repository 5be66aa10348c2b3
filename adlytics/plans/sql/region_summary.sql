SELECT region, sum(spend_inr) AS total_spend_inr, sum(impressions) AS total_impressions, sum(clicks) AS total_clicks,
  sum(purchases) AS total_purchases, sum(conversion_value_inr) AS total_conversion_value_inr,
  CASE WHEN sum(impressions) <> 0 THEN {round:sum(clicks) * 100 / sum(impressions):4} END AS ctr_pct,
  CASE WHEN sum(clicks) <> 0 THEN {round:sum(spend_inr) / sum(clicks):2} END AS cpc_inr,
  CASE WHEN sum(impressions) <> 0 THEN {round:sum(spend_inr) * 1000 / sum(impressions):2} END AS cpm_inr,
  CASE WHEN sum(spend_inr) <> 0 THEN {round:sum(conversion_value_inr) / sum(spend_inr):4} END AS roas,
  CASE WHEN sum(spend_inr) <> 0 THEN {round:(sum(conversion_value_inr) - sum(spend_inr)) * 100 / sum(spend_inr):2} END AS roi_pct
FROM ad_detail WHERE region = 'India' GROUP BY region
