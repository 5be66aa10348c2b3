, a AS (
  SELECT sl.slicer_id, sl.region AS wanted_region, d.*
  FROM slicer_states sl JOIN ad_detail d
    ON (sl.date_from IS NULL OR d.date_id >= sl.date_from) AND (sl.date_to IS NULL OR d.date_id <= sl.date_to)
   AND (sl.brand IS NULL OR d.brand = sl.brand) AND (sl.status IS NULL OR d.status = sl.status)),
everywhere AS (SELECT slicer_id, sum(spend_inr) AS spend FROM a GROUP BY slicer_id),
m AS (
  SELECT slicer_id, visual,
    CASE visual WHEN 'day' THEN strftime(date_id, '%Y-%m-%d') WHEN 'campaign' THEN campaign_name WHEN 'status' THEN status
      WHEN 'brand' THEN brand ELSE region END AS member,
    sum(spend_inr) AS s, sum(conversion_value_inr) AS v, sum(purchases) AS p, sum(impressions) AS i, sum(clicks) AS c
  FROM a CROSS JOIN (VALUES ('day'), ('campaign'), ('status'), ('brand'), ('region')) AS t(visual)
  WHERE wanted_region IS NULL OR region = wanted_region
  GROUP BY ALL)
SELECT slicer_id, visual, member, s AS total_spend, v AS total_conversion_value, p AS total_conversions,
  CASE WHEN visual = 'region' THEN CASE WHEN spend <> 0 THEN s / spend ELSE 0.0 END END AS spend_share,
  CASE WHEN i <> 0 THEN c / i ELSE 0.0 END AS ctr, CASE WHEN c <> 0 THEN s / c ELSE 0.0 END AS cpc,
  CASE WHEN s <> 0 THEN v / s ELSE 0.0 END AS roas, CASE WHEN s <> 0 THEN (v - s) / s ELSE 0.0 END AS roi,
  CASE WHEN c <> 0 THEN p / c ELSE 0.0 END AS conversion_rate,
  CAST(NULL AS DOUBLE) AS total_shopify_revenue, CAST(NULL AS DOUBLE) AS net_shopify_revenue
FROM m JOIN everywhere USING (slicer_id)
UNION ALL
SELECT sl.slicer_id, 'sales_channel', d.sales_channel, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  sum(total_sales_inr), sum(net_revenue_inr)
FROM slicer_states sl JOIN sales_detail d
  ON (sl.date_from IS NULL OR d.date_id >= sl.date_from) AND (sl.date_to IS NULL OR d.date_id <= sl.date_to)
 AND (sl.sales_channel IS NULL OR d.sales_channel = sl.sales_channel)
GROUP BY sl.slicer_id, d.sales_channel
