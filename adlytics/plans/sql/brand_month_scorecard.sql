, a AS (SELECT brand, year, month, sum(spend_inr) AS s, sum(conversion_value_inr) AS v FROM ad_detail GROUP BY ALL),
st AS (SELECT brand, year, month, sum(total_sales_inr) AS r FROM sales_detail GROUP BY ALL),
b AS (SELECT coalesce(a.brand, st.brand) AS brand, coalesce(a.year, st.year) AS year, coalesce(a.month, st.month) AS month,
  coalesce(a.s, 0.0) AS s, coalesce(a.v, 0.0) AS v, coalesce(st.r, 0.0) AS r
  FROM a FULL OUTER JOIN st ON a.brand = st.brand AND a.year = st.year AND a.month = st.month)
SELECT b.brand, b.year, b.month, b.s AS ad_spend_inr, b.r AS store_revenue_inr, CASE WHEN b.s <> 0 THEN b.v / b.s ELSE 0.0 END AS roas,
  CASE WHEN sum(b.s) OVER (PARTITION BY b.year, b.month) <> 0 THEN b.s / sum(b.s) OVER (PARTITION BY b.year, b.month) ELSE 0.0 END AS spend_share,
  p.s AS previous_month_spend, CASE WHEN p.s <> 0 THEN (b.s - p.s) / p.s END AS mom_spend_change
FROM b LEFT JOIN b p ON p.brand = b.brand AND make_date(p.year, p.month, 1) = CAST(make_date(b.year, b.month, 1) - INTERVAL 1 MONTH AS DATE)
