SELECT brand, sum(impressions) AS total_impressions, sum(clicks) AS total_clicks,
  CASE WHEN sum(impressions) <> 0 THEN {round:sum(clicks) * 100 / sum(impressions):4} END AS ctr_pct FROM ad_detail GROUP BY brand
