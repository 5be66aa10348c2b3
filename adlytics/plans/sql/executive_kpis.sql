, b AS (SELECT min(date_id) lo, max(date_id) hi FROM dim_date),
sh AS (SELECT CASE WHEN lo = last_day(lo) THEN last_day(lo - INTERVAL 1 MONTH) ELSE CAST(lo - INTERVAL 1 MONTH AS DATE) END AS lo,
              CASE WHEN hi = last_day(hi) THEN last_day(hi - INTERVAL 1 MONTH) ELSE CAST(hi - INTERVAL 1 MONTH AS DATE) END AS hi FROM b),
t AS (SELECT coalesce(sum(spend_inr), 0.0) s, coalesce(sum(conversion_value_inr), 0.0) v FROM ad_detail),
p AS (SELECT coalesce(sum(spend_inr), 0.0) ps FROM ad_detail, sh WHERE date_id BETWEEN sh.lo AND sh.hi)
SELECT t.s AS total_spend, (SELECT coalesce(sum(total_sales_inr), 0.0) FROM sales_detail) AS total_shopify_revenue,
  CASE WHEN t.s <> 0 THEN (t.v - t.s) / t.s ELSE 0.0 END AS roi, CASE WHEN t.s <> 0 THEN t.v / t.s ELSE 0.0 END AS roas,
  CASE WHEN p.ps <> 0 THEN (t.s - p.ps) / p.ps END AS mom_spend_change
FROM t, p
