SELECT year, month, month_name, channel_brand AS brand, sales_channel, region,
  sum(total_sales_inr) AS total_sales_inr, sum(returns_inr) AS total_returns_inr, sum(net_revenue_inr) AS total_net_revenue_inr,
  sum(total_orders) AS total_orders,
  CASE WHEN sum(total_orders) <> 0 THEN {round:sum(total_sales_inr) / sum(total_orders):2} END AS avg_order_value_inr
FROM sales_detail GROUP BY year, month, month_name, channel_brand, sales_channel, region
