, ad_raw AS (SELECT count(*) AS n FROM ad_export),
shop_raw AS (SELECT count(*) AS n FROM shop_export),
ad_q AS (
  SELECT 'ads' AS dataset, (SELECT n FROM ad_raw) AS raw_rows, (SELECT count(*) FROM ad_keys) AS rows_after_dedup,
    (SELECT count(*) FROM ad_dated WHERE date IS NOT NULL) AS clean_rows,
    (SELECT min(date) FROM ad_dated) AS first_date, (SELECT max(date) FROM ad_dated) AS last_date,
    (SELECT count(*) FILTER (WHERE spend_v < 0) + count(*) FILTER (WHERE impr_v < 0) + count(*) FILTER (WHERE clicks_v < 0)
        + count(*) FILTER (WHERE purch_v < 0) + count(*) FILTER (WHERE value_v < 0) FROM ad_dated WHERE date IS NOT NULL) AS negative_cells,
    (SELECT count(*) FILTER (WHERE campaign_name = 'Unknown') FROM clean_ads) AS unknown_campaign_names,
    (SELECT sum(metric_recalc_flag) FROM clean_ads) AS corrected_rows,
    (SELECT sum(is_unusual_spend) FROM clean_ads) AS unusual_spend_rows,
    (SELECT sum(is_unusual_cpc) FROM clean_ads) AS unusual_cpc_rows
),
shop_q AS (
  SELECT 'sales' AS dataset, (SELECT n FROM shop_raw) AS raw_rows, (SELECT count(*) FROM shop_keys) AS rows_after_dedup,
    (SELECT count(*) FROM clean_sales) AS clean_rows,
    (SELECT min(date) FROM clean_sales) AS first_date, (SELECT max(date) FROM clean_sales) AS last_date,
    (SELECT count(*) FILTER (WHERE sales_v < 0) + count(*) FILTER (WHERE returns_v < 0) + count(*) FILTER (WHERE orders_v < 0)
       FROM (SELECT * FROM shop_keys WHERE regexp_full_match(date_raw, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
             AND TRY_CAST(split_part(date_raw, '-', 3) || '-' || lpad(split_part(date_raw, '-', 2), 2, '0') || '-' || lpad(split_part(date_raw, '-', 1), 2, '0') AS DATE) IS NOT NULL)) AS negative_cells,
    CAST(NULL AS BIGINT) AS unknown_campaign_names, CAST(NULL AS BIGINT) AS corrected_rows,
    CAST(NULL AS BIGINT) AS unusual_spend_rows, CAST(NULL AS BIGINT) AS unusual_cpc_rows
)
SELECT dataset, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(raw_rows - rows_after_dedup AS BIGINT) AS duplicate_rows,
  {round:(raw_rows - rows_after_dedup) * 100.0 / raw_rows:1} AS duplicate_pct,
  CAST(rows_after_dedup AS BIGINT) AS rows_after_dedup, CAST(rows_after_dedup - clean_rows AS BIGINT) AS invalid_date_rows,
  CAST(clean_rows AS BIGINT) AS clean_rows, first_date, last_date, CAST(negative_cells AS BIGINT) AS negative_cells,
  CAST(unknown_campaign_names AS BIGINT) AS unknown_campaign_names, CAST(corrected_rows AS BIGINT) AS corrected_rows,
  CAST(unusual_spend_rows AS BIGINT) AS unusual_spend_rows, CAST(unusual_cpc_rows AS BIGINT) AS unusual_cpc_rows
FROM (SELECT * FROM ad_q UNION ALL SELECT * FROM shop_q)
