SELECT brand, date, campaign_name, status, region, spend_inr, impressions, clicks, purchases,
  conversion_value_inr, ctr_pct, cpc_inr, cpm_inr, roas, roi_pct, metric_recalc_flag, is_unusual_spend, is_unusual_cpc
FROM clean_ads
