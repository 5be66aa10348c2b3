, a AS (SELECT region, sum(spend_inr) AS s FROM ad_detail WHERE year = 2026 AND month = 1 GROUP BY region),
st AS (SELECT region, sum(total_sales_inr) AS r, sum(net_revenue_inr) AS n FROM sales_detail WHERE year = 2026 AND month = 1 GROUP BY region)
SELECT coalesce(a.region, st.region) AS region, coalesce(a.s, 0.0) AS ad_spend_inr, coalesce(st.r, 0.0) AS store_revenue_inr,
  coalesce(st.n, 0.0) AS store_net_revenue_inr
FROM a FULL OUTER JOIN st ON a.region = st.region
