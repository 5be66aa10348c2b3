, days AS (
  SELECT brand, campaign_name, date, sum(spend_inr) AS spend_inr,
    CASE WHEN sum(clicks) <> 0 THEN sum(spend_inr) / sum(clicks) ELSE 0.0 END AS cpc_inr
  FROM clean_ads WHERE campaign_name <> 'Unknown' GROUP BY ALL
),
compared AS (
  SELECT d.*, count(*) AS days,
    CASE WHEN min(h.spend_inr) = max(h.spend_inr) THEN min(h.spend_inr) ELSE avg(h.spend_inr) END AS usual_spend_inr,
    CASE WHEN min(h.spend_inr) = max(h.spend_inr) THEN 0 ELSE stddev_pop(h.spend_inr) END AS spend_sd,
    CASE WHEN min(h.cpc_inr) = max(h.cpc_inr) THEN min(h.cpc_inr) ELSE avg(h.cpc_inr) END AS usual_cpc_inr,
    CASE WHEN min(h.cpc_inr) = max(h.cpc_inr) THEN 0 ELSE stddev_pop(h.cpc_inr) END AS cpc_sd
  FROM days d JOIN days h ON h.brand = d.brand AND h.campaign_name = d.campaign_name AND h.date >= d.date - 28 AND h.date < d.date
  GROUP BY ALL
),
flagged AS (
  SELECT *, CAST(abs(spend_inr - usual_spend_inr) > 2 * spend_sd AS INTEGER) AS is_unusual_spend,
    CAST(abs(cpc_inr - usual_cpc_inr) > 2 * cpc_sd AS INTEGER) AS is_unusual_cpc
  FROM compared WHERE days >= 7
)
SELECT brand, campaign_name, date, spend_inr, usual_spend_inr, is_unusual_spend, cpc_inr, usual_cpc_inr, is_unusual_cpc
FROM flagged WHERE is_unusual_spend + is_unusual_cpc > 0
