SELECT sales_channel, sum(total_sales_inr) AS total_shopify_revenue, sum(net_revenue_inr) AS net_shopify_revenue FROM sales_detail GROUP BY sales_channel
