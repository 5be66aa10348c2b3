, rows AS (
  SELECT date_id, brand, campaign_name, region, {round:spend_inr:2} AS spend_inr, {round:cpc_inr:2} AS cpc_inr, {round:roas:3} AS roas,
    is_unusual_spend, is_unusual_cpc, CASE WHEN is_unusual_spend = 1 THEN 'spend' ELSE 'cpc' END AS alert_type
  FROM ad_detail WHERE is_unusual_spend = 1 OR is_unusual_cpc = 1),
m AS (
  SELECT q.request_id, r.*, row_number() OVER (PARTITION BY q.request_id ORDER BY r.spend_inr DESC, r.date_id, r.campaign_name, r.region, r.cpc_inr, r.roas) AS n
  FROM alert_requests q JOIN rows r
    ON (q.brand_filter = 'All brands' OR r.brand = q.brand_filter)
   AND ((q.flag_type = 'Unusual Spend' AND r.is_unusual_spend = 1) OR (q.flag_type = 'Unusual CPC' AND r.is_unusual_cpc = 1) OR q.flag_type = 'Either'))
SELECT request_id, date_id, brand, campaign_name, region, spend_inr, cpc_inr, roas, is_unusual_spend, is_unusual_cpc, alert_type FROM m WHERE n <= 100
