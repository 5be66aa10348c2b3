, arrivals AS (
  SELECT 'ads' AS dataset, {label:brand_raw} AS brand, date, abs({finite:coalesce(spend_v, 0.0)}) AS amount, loaded_at
  FROM ad_dated WHERE date IS NOT NULL
  UNION ALL
  SELECT 'sales', {label:brand_raw}, date, abs({finite:coalesce(sales_v, 0.0)}), loaded_at
  FROM shop_dated WHERE date IS NOT NULL),
added AS (
  SELECT dataset, brand, CAST(date_trunc('month', date) AS DATE) AS report_month,
    CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS load_month,
    count(*) AS rows_added, sum(amount) AS amount_added_inr
  FROM arrivals GROUP BY ALL),
running AS (
  SELECT *, sum(amount_added_inr) OVER (PARTITION BY dataset, brand, report_month ORDER BY load_month NULLS FIRST) AS amount_to_date_inr,
    sum(amount_added_inr) OVER (PARTITION BY dataset, brand, report_month) AS final
  FROM added)
SELECT dataset, brand, report_month, load_month, rows_added, amount_added_inr, amount_to_date_inr,
  CASE WHEN final <> 0 THEN amount_to_date_inr / final ELSE 0.0 END AS complete_share
FROM running
