SELECT region, sum(spend_inr) AS total_spend, sum(conversion_value_inr) AS total_conversion_value,
  CASE WHEN sum(spend_inr) <> 0 THEN {round:sum(conversion_value_inr) / sum(spend_inr):4} END AS roas
FROM ad_detail WHERE campaign_name = 'Evergreen_Advantage-In 1X | Always On' GROUP BY region
