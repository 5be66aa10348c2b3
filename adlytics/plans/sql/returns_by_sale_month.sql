, lines AS (
  SELECT *, CASE WHEN order_id = 'Unknown' THEN 'line ' || row_number() OVER () ELSE 'order ' || order_id END AS own FROM clean_sales
),
orders AS (
  SELECT own, coalesce(min(brand) FILTER (brand <> 'Unknown'), 'Unknown') AS brand,
    CAST(date_trunc('month', min(date) FILTER (total_sales_inr > 0)) AS DATE) AS sale_month, sum(total_sales_inr) AS sales
  FROM lines GROUP BY own
),
returned AS (
  SELECT o.brand, o.sale_month, CAST(datediff('month', o.sale_month, l.date) AS INTEGER) AS months_later,
    sum(l.returns_inr) AS returned_inr, count(DISTINCT l.own) AS returning_orders
  FROM lines l JOIN orders o ON o.own = l.own WHERE l.returns_inr > 0 GROUP BY ALL
),
cohorts AS (SELECT brand, sale_month, sum(sales) AS cohort_sales_inr FROM orders GROUP BY ALL)
SELECT r.brand, r.sale_month, months_later, returned_inr, returning_orders, cohort_sales_inr,
  CASE WHEN r.sale_month IS NOT NULL
    THEN sum(returned_inr) OVER (PARTITION BY r.brand, r.sale_month ORDER BY months_later) / cohort_sales_inr END AS returned_share_to_date
FROM returned r JOIN cohorts c ON c.brand = r.brand AND c.sale_month IS NOT DISTINCT FROM r.sale_month
