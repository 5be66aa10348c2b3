SELECT brand, campaign_name, CAST(sum(is_unusual_spend) AS BIGINT) AS unusual_spend_rows, CAST(sum(is_unusual_cpc) AS BIGINT) AS unusual_cpc_rows,
  CAST(count(*) AS BIGINT) AS flagged_rows, sum(spend_inr) AS flagged_spend_inr
FROM ad_detail WHERE is_unusual_spend = 1 OR is_unusual_cpc = 1 GROUP BY brand, campaign_name
