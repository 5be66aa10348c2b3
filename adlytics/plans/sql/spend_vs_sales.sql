, a AS (SELECT brand, year, month, sum(spend_inr) AS s, sum(conversion_value_inr) AS v FROM ad_detail GROUP BY ALL),
st AS (SELECT brand, year, month, sum(total_sales_inr) AS r, sum(net_revenue_inr) AS n, sum(total_orders) AS o FROM sales_detail GROUP BY ALL)
SELECT coalesce(a.brand, st.brand) AS brand, coalesce(a.year, st.year) AS year, coalesce(a.month, st.month) AS month,
  coalesce(a.s, 0.0) AS ad_spend_inr, coalesce(a.v, 0.0) AS ad_conversion_value_inr, coalesce(st.r, 0.0) AS store_revenue_inr,
  coalesce(st.n, 0.0) AS store_net_revenue_inr, coalesce(st.o, 0.0) AS store_orders,
  CASE WHEN coalesce(a.s, 0.0) <> 0 THEN coalesce(st.r, 0.0) / a.s END AS roas_on_store_revenue
FROM a FULL OUTER JOIN st ON a.brand = st.brand AND a.year = st.year AND a.month = st.month
