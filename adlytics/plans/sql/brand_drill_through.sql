, st AS (SELECT brand, 'status' AS section, status AS member, sum(spend_inr) AS total_spend, sum(conversion_value_inr) AS total_conversion_value,
  CAST(NULL AS DOUBLE) AS spend_share, CAST(NULL AS DOUBLE) AS total_shopify_revenue, CAST(NULL AS DOUBLE) AS net_shopify_revenue FROM ad_detail GROUP BY brand, status),
rg AS (SELECT brand, 'region' AS section, region AS member, total_spend, CAST(NULL AS DOUBLE) AS total_conversion_value,
  CASE WHEN sum(total_spend) OVER (PARTITION BY brand) <> 0 THEN total_spend / sum(total_spend) OVER (PARTITION BY brand) ELSE 0.0 END AS spend_share,
  CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM (SELECT brand, region, sum(spend_inr) AS total_spend FROM ad_detail GROUP BY brand, region)),
ch AS (SELECT b.brand, 'sales_channel' AS section, c.sales_channel AS member, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), c.r, c.n
  FROM (SELECT DISTINCT brand FROM dim_campaign) b,
       (SELECT sales_channel, sum(total_sales_inr) AS r, sum(net_revenue_inr) AS n FROM sales_detail GROUP BY sales_channel) c)
SELECT * FROM st UNION ALL SELECT * FROM rg UNION ALL SELECT * FROM ch
