, mo AS (SELECT DISTINCT year, month FROM dim_date),
a AS (SELECT year, month, sum(spend_inr) s, sum(conversion_value_inr) v, sum(purchases) p, sum(impressions) i, sum(clicks) c FROM ad_detail GROUP BY ALL),
st AS (SELECT year, month, sum(total_sales_inr) r, sum(net_revenue_inr) n, sum(total_orders) o FROM sales_detail GROUP BY ALL),
j AS (SELECT mo.year, mo.month, coalesce(s, 0.0) s, coalesce(v, 0.0) v, coalesce(p, 0.0) p, coalesce(i, 0.0) i, coalesce(c, 0.0) c,
  coalesce(r, 0.0) r, coalesce(n, 0.0) n, coalesce(o, 0.0) o
  FROM mo LEFT JOIN a USING (year, month) LEFT JOIN st USING (year, month))
SELECT year, month, s AS total_spend, r AS total_shopify_revenue, v AS total_conversion_value, n AS net_shopify_revenue,
  p AS total_conversions, i AS total_impressions, c AS total_clicks, o AS total_orders,
  CASE WHEN i <> 0 THEN c / i ELSE 0.0 END AS ctr, CASE WHEN c <> 0 THEN s / c ELSE 0.0 END AS cpc,
  CASE WHEN i <> 0 THEN s * 1000 / i ELSE 0.0 END AS cpm, CASE WHEN s <> 0 THEN v / s ELSE 0.0 END AS roas,
  CASE WHEN s <> 0 THEN (v - s) / s ELSE 0.0 END AS roi, CASE WHEN c <> 0 THEN p / c ELSE 0.0 END AS conversion_rate
FROM j
