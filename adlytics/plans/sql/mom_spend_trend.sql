, m AS (SELECT date_trunc('month', date_id) AS m, sum(spend_inr) AS total_spend FROM ad_detail WHERE brand = 'Brand A' GROUP BY 1)
SELECT CAST(year(m.m) AS INTEGER) AS year, CAST(month(m.m) AS INTEGER) AS month, m.total_spend, p.total_spend AS previous_month_spend,
  CASE WHEN p.total_spend <> 0 THEN (m.total_spend - p.total_spend) / p.total_spend END AS mom_spend_change
FROM m LEFT JOIN m p ON p.m = m.m - INTERVAL 1 MONTH
