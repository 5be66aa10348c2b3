SELECT brand, date, order_id, sales_channel, region, total_sales_inr, returns_inr, total_orders
FROM clean_sales
