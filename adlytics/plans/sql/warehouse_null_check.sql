SELECT * , null_count = 0 AS passed FROM (
  SELECT 'fact_campaign_performance' AS table_name, 'date_id' AS column_name, CAST(count(*) FILTER (WHERE date_id IS NULL) AS BIGINT) AS null_count FROM ad_detail
  UNION ALL SELECT 'fact_campaign_performance', 'campaign_id', CAST(count(*) FILTER (WHERE campaign_id IS NULL) AS BIGINT) FROM ad_detail
  UNION ALL SELECT 'fact_campaign_performance', 'spend_inr', CAST(count(*) FILTER (WHERE spend_inr IS NULL) AS BIGINT) FROM ad_detail
  UNION ALL SELECT 'fact_sales', 'date_id', CAST(count(*) FILTER (WHERE date_id IS NULL) AS BIGINT) FROM sales_detail
  UNION ALL SELECT 'fact_sales', 'channel_id', CAST(count(*) FILTER (WHERE channel_id IS NULL) AS BIGINT) FROM sales_detail)
