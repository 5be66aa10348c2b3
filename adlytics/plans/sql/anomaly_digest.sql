SELECT CAST(row_number() OVER (ORDER BY flagged_spend_inr DESC, brand, region) AS INTEGER) AS rank, *
FROM (SELECT brand, region, CAST(count(*) AS BIGINT) AS flagged_rows, CAST(sum(is_unusual_spend) AS BIGINT) AS unusual_spend_rows,
  CAST(sum(is_unusual_cpc) AS BIGINT) AS unusual_cpc_rows, sum(spend_inr) AS flagged_spend_inr
  FROM ad_detail WHERE is_unusual_spend = 1 OR is_unusual_cpc = 1 GROUP BY brand, region)
