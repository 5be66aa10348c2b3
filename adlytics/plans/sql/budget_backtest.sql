, m AS (SELECT date_trunc('month', date_id) AS m, brand, region, sum(spend_inr) AS s, sum(conversion_value_inr) AS v FROM ad_detail GROUP BY ALL),
p AS (
  SELECT m.m, m.brand, m.region, m.s, m.v, sum(e.v) / sum(e.s) AS roas
  FROM m JOIN m e ON e.brand = m.brand AND e.region = m.region AND e.m < m.m
  WHERE m.s > 0 GROUP BY ALL HAVING sum(e.s) > 0),
w AS (SELECT *, CASE WHEN roas < 1 THEN 0.0 ELSE roas END AS w FROM p),
t AS (SELECT m, sum(s) AS budget, sum(w) AS weights FROM w GROUP BY m),
g AS (SELECT w.*, CASE WHEN weights = 0 THEN 0.0 ELSE budget * w / weights END AS given FROM w JOIN t USING (m))
SELECT CAST(year(m) AS INT) AS year, CAST(month(m) AS INT) AS month, brand, region, s AS actual_spend_inr, v AS actual_value_inr,
  roas AS past_roas, given AS suggested_spend_inr, given * v / s AS expected_value_inr
FROM g
