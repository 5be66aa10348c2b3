SELECT * FROM sales_by_brand_day
