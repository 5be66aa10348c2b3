, words AS (
  SELECT DISTINCT brand, campaign_name, unnest(regexp_extract_all(lower(campaign_name), '[\p{L}\p{M}\p{Nd}]*\p{L}[\p{L}\p{M}\p{Nd}]*')) AS word
  FROM clean_ads WHERE campaign_name <> 'Unknown'
)
SELECT word, count(DISTINCT (brand, campaign_name)) AS campaigns, sum(spend_inr) AS spend_inr, sum(clicks) AS clicks, sum(purchases) AS purchases,
  sum(conversion_value_inr) AS conversion_value_inr,
  CASE WHEN sum(spend_inr) <> 0 THEN sum(conversion_value_inr) / sum(spend_inr) ELSE 0.0 END AS roas,
  CASE WHEN sum(clicks) <> 0 THEN sum(purchases) / sum(clicks) ELSE 0.0 END AS conversion_rate,
  CASE WHEN sum(clicks) <> 0 THEN sum(spend_inr) / sum(clicks) ELSE 0.0 END AS cpc_inr
FROM words JOIN clean_ads USING (brand, campaign_name) GROUP BY word
