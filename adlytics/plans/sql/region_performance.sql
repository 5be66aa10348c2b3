SELECT year, month, month_name, brand, region,
  sum(spend_inr) AS total_spend_inr, sum(impressions) AS total_impressions, sum(clicks) AS total_clicks,
  sum(purchases) AS total_purchases, sum(conversion_value_inr) AS total_conversion_value_inr,
  CASE WHEN sum(spend_inr) <> 0 THEN {round:sum(conversion_value_inr) / sum(spend_inr):4} END AS agg_roas,
  CASE WHEN sum(spend_inr) <> 0 THEN {round:(sum(conversion_value_inr) - sum(spend_inr)) * 100 / sum(spend_inr):2} END AS agg_roi_pct
FROM ad_detail GROUP BY year, month, month_name, brand, region
