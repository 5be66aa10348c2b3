, a AS (
  SELECT sl.slicer_id, sum(spend_inr) s, sum(conversion_value_inr) v, sum(purchases) p, sum(impressions) i, sum(clicks) c
  FROM slicer_states sl JOIN ad_detail d
    ON (sl.date_from IS NULL OR d.date_id >= sl.date_from) AND (sl.date_to IS NULL OR d.date_id <= sl.date_to)
   AND (sl.brand IS NULL OR d.brand = sl.brand) AND (sl.region IS NULL OR d.region = sl.region) AND (sl.status IS NULL OR d.status = sl.status)
  GROUP BY sl.slicer_id),
st AS (
  SELECT sl.slicer_id, sum(total_sales_inr) r, sum(net_revenue_inr) n, sum(total_orders) o
  FROM slicer_states sl JOIN sales_detail d
    ON (sl.date_from IS NULL OR d.date_id >= sl.date_from) AND (sl.date_to IS NULL OR d.date_id <= sl.date_to)
   AND (sl.sales_channel IS NULL OR d.sales_channel = sl.sales_channel)
  GROUP BY sl.slicer_id),
j AS (SELECT sl.slicer_id, coalesce(s, 0.0) s, coalesce(v, 0.0) v, coalesce(p, 0.0) p, coalesce(i, 0.0) i, coalesce(c, 0.0) c,
  coalesce(r, 0.0) r, coalesce(n, 0.0) n, coalesce(o, 0.0) o
  FROM slicer_states sl LEFT JOIN a USING (slicer_id) LEFT JOIN st USING (slicer_id))
SELECT slicer_id, s AS total_spend, r AS total_shopify_revenue, v AS total_conversion_value, n AS net_shopify_revenue,
  p AS total_conversions, i AS total_impressions, c AS total_clicks, o AS total_orders,
  CASE WHEN i <> 0 THEN c / i ELSE 0.0 END AS ctr, CASE WHEN c <> 0 THEN s / c ELSE 0.0 END AS cpc,
  CASE WHEN i <> 0 THEN s * 1000 / i ELSE 0.0 END AS cpm, CASE WHEN s <> 0 THEN v / s ELSE 0.0 END AS roas,
  CASE WHEN s <> 0 THEN (v - s) / s ELSE 0.0 END AS roi, CASE WHEN c <> 0 THEN p / c ELSE 0.0 END AS conversion_rate
FROM j
