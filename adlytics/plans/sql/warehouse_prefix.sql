-- Cleaned exports and the star schema, stated in DuckDB SQL over the raw
-- ad_export and shop_export tables. Every query body below starts from these
-- common table expressions.
WITH
ad_keys AS (
  SELECT
    CASE WHEN data_source_name IS NULL OR data_source_name IN ('', 'NaN', 'nan', '-NaN', '-nan', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', '#N/A', '#NA', '<NA>') THEN NULL ELSE data_source_name END AS brand_raw,
    CASE WHEN report_date IS NULL OR report_date IN ('', 'NaN', 'nan', '-NaN', '-nan', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', '#N/A', '#NA', '<NA>') THEN NULL ELSE report_date END AS date_raw,
    CASE WHEN campaign_name IS NULL OR campaign_name IN ('', 'NaN', 'nan', '-NaN', '-nan', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', '#N/A', '#NA', '<NA>') THEN NULL ELSE campaign_name END AS name_raw,
    CASE WHEN campaign_effective_status IS NULL OR campaign_effective_status IN ('', 'NaN', 'nan', '-NaN', '-nan', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', '#N/A', '#NA', '<NA>') THEN NULL ELSE campaign_effective_status END AS status_raw,
    CASE WHEN country_funnel IS NULL OR country_funnel IN ('', 'NaN', 'nan', '-NaN', '-nan', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', '#N/A', '#NA', '<NA>') THEN NULL ELSE country_funnel END AS region_raw,
    {metric_keys:amount_spent_inr:spend},
    {metric_keys:impressions:impr},
    {metric_keys:clicks_all:clicks},
    {metric_keys:purchases:purch},
    {metric_keys:purchases_conversion_value_inr:value},
    {metric_keys:reach:reach},
    min(loaded_at) AS loaded_at
  FROM ad_export GROUP BY ALL
),
ad_dated AS (
  SELECT *, CASE WHEN regexp_full_match(date_raw, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
     THEN TRY_CAST(split_part(date_raw, '-', 3) || '-' || lpad(split_part(date_raw, '-', 2), 2, '0') || '-' || lpad(split_part(date_raw, '-', 1), 2, '0') AS DATE) END AS date
  FROM ad_keys
),
ad_repaired AS (
  SELECT
    {label:brand_raw} AS brand,
    date,
    {label:name_raw} AS campaign_name,
    {label:status_raw} AS status,
    {label:region_raw} AS region,
    abs(coalesce(spend_v, 0.0)) AS s, abs(coalesce(impr_v, 0.0)) AS i, abs(coalesce(clicks_v, 0.0)) AS c,
    abs(coalesce(purch_v, 0.0)) AS p, abs(coalesce(value_v, 0.0)) AS v,
    CAST(spend_v IS NULL OR spend_v < 0 OR impr_v IS NULL OR impr_v < 0 OR clicks_v IS NULL OR clicks_v < 0
         OR purch_v IS NULL OR purch_v < 0 OR value_v IS NULL OR value_v < 0 AS INTEGER) AS metric_recalc_flag
  FROM ad_dated WHERE date IS NOT NULL
),
ad_ratios AS (
  SELECT brand, date, campaign_name, status, region, s, i, c, p, v, metric_recalc_flag,
    CASE WHEN i > 0 THEN c / i * 100 ELSE 0.0 END AS ctr_pct,
    CASE WHEN c > 0 THEN s / c ELSE 0.0 END AS cpc_inr,
    CASE WHEN i > 0 THEN s / i * 1000 ELSE 0.0 END AS cpm_inr,
    CASE WHEN s > 0 THEN v / s ELSE 0.0 END AS roas,
    CASE WHEN s > 0 THEN (v - s) / s * 100 ELSE 0.0 END AS roi_pct
  FROM ad_repaired
),
ad_finite AS (
  SELECT brand, date, campaign_name, status, region,
    {finite:s} AS spend_inr, {finite:i} AS impressions, {finite:c} AS clicks, {finite:p} AS purchases,
    {finite:v} AS conversion_value_inr, {finite:ctr_pct} AS ctr_pct, {finite:cpc_inr} AS cpc_inr,
    {finite:cpm_inr} AS cpm_inr, {finite:roas} AS roas, {finite:roi_pct} AS roi_pct, metric_recalc_flag
  FROM ad_ratios
),
ad_stats AS (
  SELECT avg(spend_inr) AS ms, stddev_pop(spend_inr) AS ss, avg(cpc_inr) AS mc, stddev_pop(cpc_inr) AS sc FROM ad_finite
),
clean_ads AS (
  SELECT a.*,
    CAST(abs(CASE WHEN st.ss > 0 THEN (a.spend_inr - st.ms) / st.ss ELSE 0.0 END) > 2 AS INTEGER) AS is_unusual_spend,
    CAST(abs(CASE WHEN st.sc > 0 THEN (a.cpc_inr - st.mc) / st.sc ELSE 0.0 END) > 2 AS INTEGER) AS is_unusual_cpc
  FROM ad_finite a, ad_stats st
),
shop_keys AS (
  SELECT
    CASE WHEN data_source_name IS NULL OR data_source_name IN ('', 'NaN', 'nan', '-NaN', '-nan', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', '#N/A', '#NA', '<NA>') THEN NULL ELSE data_source_name END AS brand_raw,
    CASE WHEN report_date IS NULL OR report_date IN ('', 'NaN', 'nan', '-NaN', '-nan', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', '#N/A', '#NA', '<NA>') THEN NULL ELSE report_date END AS date_raw,
    CASE WHEN order_id IS NULL OR order_id IN ('', 'NaN', 'nan', '-NaN', '-nan', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', '#N/A', '#NA', '<NA>') THEN NULL
         WHEN regexp_full_match({strip:order_id}, '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches({strip:order_id}, '[0-9]')
         THEN CAST(CAST({strip:order_id} AS DECIMAL(38,6)) AS VARCHAR)
         ELSE 'text:' || order_id END AS order_raw,
    CASE WHEN sales_channel IS NULL OR sales_channel IN ('', 'NaN', 'nan', '-NaN', '-nan', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', '#N/A', '#NA', '<NA>') THEN NULL ELSE sales_channel END AS channel_raw,
    CASE WHEN country_funnel IS NULL OR country_funnel IN ('', 'NaN', 'nan', '-NaN', '-nan', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', '#N/A', '#NA', '<NA>') THEN NULL ELSE country_funnel END AS region_raw,
    {metric_keys:total_sales_inr:sales},
    {metric_keys:returns_inr:returns},
    {metric_keys:orders:orders},
    min(loaded_at) AS loaded_at
  FROM shop_export GROUP BY ALL
),
shop_dated AS (
  SELECT *, CASE WHEN regexp_full_match(date_raw, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
     THEN TRY_CAST(split_part(date_raw, '-', 3) || '-' || lpad(split_part(date_raw, '-', 2), 2, '0') || '-' || lpad(split_part(date_raw, '-', 1), 2, '0') AS DATE) END AS date
  FROM shop_keys
),
clean_sales AS (
  SELECT
    {label:brand_raw} AS brand,
    date,
    CASE WHEN order_raw IS NULL THEN 'Unknown'
         WHEN order_raw LIKE 'text:%' THEN CASE WHEN {strip:substr(order_raw, 6)} = '' THEN 'Unknown' ELSE {strip:substr(order_raw, 6)} END
         ELSE CAST(CAST(trunc(CAST(order_raw AS DECIMAL(38,6))) AS DECIMAL(38,0)) AS VARCHAR) END AS order_id,
    {label:channel_raw} AS sales_channel,
    {label:region_raw} AS region,
    abs({finite:coalesce(sales_v, 0.0)}) AS total_sales_inr,
    abs({finite:coalesce(returns_v, 0.0)}) AS returns_inr,
    abs({finite:coalesce(orders_v, 0.0)}) AS total_orders
  FROM shop_dated WHERE date IS NOT NULL
),
dim_date AS (
  SELECT date_id,
    CAST(dayofweek(date_id) AS INTEGER) AS day_of_week,
    CAST(strftime(date_id, '%W') AS INTEGER) AS week,
    CAST(month(date_id) AS INTEGER) AS month,
    strftime(date_id, '%B') AS month_name,
    CAST(quarter(date_id) AS INTEGER) AS quarter,
    CAST(year(date_id) AS INTEGER) AS year
  FROM (SELECT date AS date_id FROM clean_ads UNION SELECT date FROM clean_sales)
),
dim_campaign AS (
  SELECT CAST(row_number() OVER (ORDER BY brand, campaign_name, region, status) AS BIGINT) AS campaign_id,
    brand, campaign_name, status, region
  FROM (SELECT DISTINCT brand, campaign_name, status, region FROM clean_ads)
),
dim_channel AS (
  SELECT CAST(row_number() OVER (ORDER BY brand, sales_channel) AS BIGINT) AS channel_id, brand, sales_channel
  FROM (SELECT DISTINCT brand, sales_channel FROM clean_sales)
),
ad_detail AS (
  SELECT a.date AS date_id, d.campaign_id, a.brand, a.campaign_name, a.status, a.region,
    a.spend_inr, a.impressions, a.clicks, a.purchases, a.conversion_value_inr,
    a.ctr_pct, a.cpc_inr, a.cpm_inr, a.roas, a.roi_pct, a.metric_recalc_flag, a.is_unusual_spend, a.is_unusual_cpc,
    dd.day_of_week, dd.week, dd.month, dd.month_name, dd.quarter, dd.year
  FROM clean_ads a
  JOIN dim_campaign d ON a.brand = d.brand AND a.campaign_name = d.campaign_name AND a.status = d.status AND a.region = d.region
  JOIN dim_date dd ON dd.date_id = a.date
),
sales_detail AS (
  SELECT s.date AS date_id, c.channel_id, s.order_id, s.brand, c.brand AS channel_brand, c.sales_channel, s.region,
    s.total_sales_inr, s.returns_inr, s.total_orders, s.total_sales_inr - s.returns_inr AS net_revenue_inr,
    dd.day_of_week, dd.week, dd.month, dd.month_name, dd.quarter, dd.year
  FROM clean_sales s
  JOIN dim_channel c ON s.brand = c.brand AND s.sales_channel = c.sales_channel
  JOIN dim_date dd ON dd.date_id = s.date
),
sales_by_brand_day AS (
  SELECT date_id, brand, sum(total_sales_inr) AS total_sales_inr, sum(returns_inr) AS returns_inr,
    sum(net_revenue_inr) AS net_revenue_inr, sum(total_orders) AS total_orders,
    CASE WHEN sum(total_orders) <> 0 THEN {round:sum(total_sales_inr) / sum(total_orders):2} END AS avg_order_value_inr
  FROM sales_detail GROUP BY date_id, brand
),
ad_with_sales AS (
  SELECT a.*, s.total_sales_inr AS shopify_sales_inr, s.returns_inr AS shopify_returns_inr,
    s.net_revenue_inr AS shopify_net_revenue_inr, s.total_orders AS shopify_orders,
    s.avg_order_value_inr AS shopify_avg_order_value_inr
  FROM ad_detail a LEFT JOIN sales_by_brand_day s ON s.date_id = a.date_id AND s.brand = a.brand
)
