SELECT date_id, day_of_week, week, month, month_name, quarter, year, brand, campaign_name,
  status AS campaign_status, region, spend_inr, impressions, clicks, purchases, conversion_value_inr,
  ctr_pct, cpc_inr, cpm_inr, roas, roi_pct, metric_recalc_flag, is_unusual_spend, is_unusual_cpc,
  shopify_sales_inr, shopify_returns_inr, shopify_net_revenue_inr, shopify_orders, shopify_avg_order_value_inr
FROM ad_with_sales WHERE brand = 'Brand A' AND date_id BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
  AND regexp_matches(campaign_name, '(?i)tof') AND roas >= 1.0
