SELECT brand, region, year, quarter, month, month_name, CAST(count(DISTINCT campaign_name) AS BIGINT) AS active_campaigns,
  sum(spend_inr) AS total_spend_inr, sum(impressions) AS total_impressions, sum(clicks) AS total_clicks,
  sum(purchases) AS total_purchases, sum(conversion_value_inr) AS total_conversion_value_inr,
  CASE WHEN sum(impressions) <> 0 THEN {round:sum(clicks) * 100 / sum(impressions):4} END AS agg_ctr_pct,
  CASE WHEN sum(clicks) <> 0 THEN {round:sum(spend_inr) / sum(clicks):2} END AS agg_cpc_inr,
  CASE WHEN sum(impressions) <> 0 THEN {round:sum(spend_inr) * 1000 / sum(impressions):2} END AS agg_cpm_inr,
  CASE WHEN sum(spend_inr) <> 0 THEN {round:sum(conversion_value_inr) / sum(spend_inr):4} END AS agg_roas,
  CASE WHEN sum(spend_inr) <> 0 THEN {round:(sum(conversion_value_inr) - sum(spend_inr)) * 100 / sum(spend_inr):2} END AS agg_roi_pct,
  coalesce(sum(shopify_sales_inr), 0.0) AS shopify_revenue_inr, coalesce(sum(shopify_returns_inr), 0.0) AS shopify_returns_inr,
  coalesce(sum(shopify_net_revenue_inr), 0.0) AS shopify_net_revenue_inr, coalesce(sum(shopify_orders), 0.0) AS shopify_total_orders
FROM ad_with_sales GROUP BY brand, region, year, quarter, month, month_name
