SELECT brand, region, sum(spend_inr) AS historical_spend_inr, sum(conversion_value_inr) AS historical_conversion_value_inr,
  {round:sum(conversion_value_inr) / sum(spend_inr):3} AS historical_roas,
  {round:(sum(conversion_value_inr) - sum(spend_inr)) * 100 / sum(spend_inr):1} AS historical_roi_pct,
  coalesce(sum(shopify_sales_inr), 0.0) AS shopify_revenue_inr
FROM ad_with_sales GROUP BY brand, region HAVING sum(spend_inr) > 0
