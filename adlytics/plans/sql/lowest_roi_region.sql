SELECT region, total_spend, total_conversion_value, CASE WHEN total_spend <> 0 THEN (total_conversion_value - total_spend) * 100 / total_spend END AS roi_pct
FROM (SELECT region, sum(spend_inr) AS total_spend, sum(conversion_value_inr) AS total_conversion_value FROM ad_detail
      WHERE date_id BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' GROUP BY region)
ORDER BY roi_pct ASC NULLS LAST, region LIMIT 1
