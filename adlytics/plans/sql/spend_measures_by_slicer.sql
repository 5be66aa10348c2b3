, r AS (
  SELECT slicer_id, min(date_id) AS lo, max(date_id) AS hi
  FROM slicer_states sl JOIN dim_date ON (date_from IS NULL OR date_id >= date_from) AND (date_to IS NULL OR date_id <= date_to)
  GROUP BY slicer_id),
b AS (
  SELECT slicer_id,
    CASE WHEN lo = last_day(lo) THEN last_day(lo - INTERVAL 1 MONTH) ELSE lo - INTERVAL 1 MONTH END AS lo,
    CASE WHEN hi = last_day(hi) THEN last_day(hi - INTERVAL 1 MONTH) ELSE hi - INTERVAL 1 MONTH END AS hi
  FROM r),
s AS (
  SELECT sl.slicer_id,
    coalesce(sum(spend_inr) FILTER ((sl.date_from IS NULL OR date_id >= sl.date_from) AND (sl.date_to IS NULL OR date_id <= sl.date_to)
      AND (sl.region IS NULL OR d.region = sl.region)), 0.0) AS own,
    coalesce(sum(spend_inr) FILTER ((sl.date_from IS NULL OR date_id >= sl.date_from) AND (sl.date_to IS NULL OR date_id <= sl.date_to)), 0.0) AS everywhere,
    sum(spend_inr) FILTER (date_id BETWEEN b.lo AND b.hi AND (sl.region IS NULL OR d.region = sl.region)) AS previous
  FROM slicer_states sl LEFT JOIN b USING (slicer_id)
  LEFT JOIN ad_detail d ON (sl.brand IS NULL OR d.brand = sl.brand) AND (sl.status IS NULL OR d.status = sl.status)
  GROUP BY sl.slicer_id)
SELECT slicer_id, own AS total_spend, CASE WHEN everywhere = 0 THEN 0.0 ELSE own / everywhere END AS spend_share,
  previous AS previous_month_spend, CASE WHEN previous <> 0 THEN (own - previous) / previous END AS mom_spend_change
FROM s
