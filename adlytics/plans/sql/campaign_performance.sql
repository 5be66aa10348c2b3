SELECT brand, campaign_name, status, region, min(date_id) AS first_seen_date, max(date_id) AS last_seen_date,
  sum(spend_inr) AS total_spend_inr, sum(impressions) AS total_impressions, sum(clicks) AS total_clicks,
  sum(purchases) AS total_purchases, sum(conversion_value_inr) AS total_conversion_value_inr,
  CASE WHEN sum(impressions) <> 0 THEN {round:sum(clicks) * 100 / sum(impressions):4} END AS agg_ctr_pct,
  CASE WHEN sum(clicks) <> 0 THEN {round:sum(spend_inr) / sum(clicks):2} END AS agg_cpc_inr,
  CASE WHEN sum(impressions) <> 0 THEN {round:sum(spend_inr) * 1000 / sum(impressions):2} END AS agg_cpm_inr,
  CASE WHEN sum(spend_inr) <> 0 THEN {round:sum(conversion_value_inr) / sum(spend_inr):4} END AS agg_roas,
  CASE WHEN sum(spend_inr) <> 0 THEN {round:(sum(conversion_value_inr) - sum(spend_inr)) * 100 / sum(spend_inr):2} END AS agg_roi_pct,
  CAST(sum(is_unusual_spend) AS BIGINT) AS days_unusual_spend, CAST(sum(is_unusual_cpc) AS BIGINT) AS days_unusual_cpc
FROM ad_detail GROUP BY brand, campaign_name, status, region
